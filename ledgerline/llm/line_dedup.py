"""Removal of lines that many sites share, such as licence notes and menus.

A HyperLogLog sketch for each line hash estimates on how many sites the line
occurs. The sketches merge in partial aggregation, so a line that a third of all
documents hold is no burden. Where an estimate is too near the threshold to be
trusted, the distinct sites are counted exactly. Lines on at least ``min_sites``
sites are removed from all documents.

Lines are compared without surrounding white space. Lines without a word, NULL
texts and rows without a site never count and never change. Run it after exact
deduplication: whole documents copied across many sites look like boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import WHITE_SPACE, documents, staged

#: Sketches have 2 to this power registers; their relative standard error is 1.04 / sqrt(registers).
SKETCH_BITS = 9
#: Estimates within so many standard errors of the threshold are counted exactly.
NEAR_ERRORS = 5


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))


def _has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE)) != ""


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines (line, site) that occur on at least ``min_sites`` sites."""
    spread = staged(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") > 1), "line-spread")
    band = NEAR_ERRORS * 1.04 / (1 << SKETCH_BITS) ** 0.5 * min_sites
    near = spread.where(F.abs(F.col("sites") - min_sites) <= max(1, band)).select("line")
    counted = (lines.join(near, "line", "left_semi").distinct()
               .groupBy("line").agg(F.count(F.lit(1)).alias("sites"))
               .where(F.col("sites") >= min_sites).select("line"))
    return spread.where(F.col("sites") > min_sites + max(1, band)).select("line").unionByName(counted)


def remove_widespread_lines(docs: DataFrame, min_sites: int, ident: str = "doc_id", text: str = "text",
                            site: str = "source") -> DataFrame:
    """Every row's ident, text without the widespread lines, n_lines and n_removed."""
    rows = docs.select(F.col(ident).alias("id"), F.col(text).alias("body"), F.col(site).alias("site"))
    lines = staged(rows.select("id", "site", F.explode(F.split("body", "\n")).alias("text"))
                   .where(_has_word(F.col("text"))).select("id", "site", _line_hash(F.col("text")).alias("line")),
                   "lines")
    marked = widespread_lines(lines.where("site IS NOT NULL").select("line", "site"), min_sites)
    hits = (lines.select("id", "line").join(marked, "line").groupBy("id").agg(F.collect_set("line").alias("hits")))
    held = F.split("body", "\n")
    left = F.filter(held, lambda x: ~(_has_word(x) & F.array_contains("hits", _line_hash(x))))
    joined = rows.join(hits.withColumnRenamed("id", "hit_id"), F.col("id").eqNullSafe(F.col("hit_id")), "left")
    found = F.col("hits").isNotNull() & F.col("body").isNotNull()
    return joined.select(
        F.col("id").alias(ident), F.when(found, F.array_join(left, "\n")).otherwise(F.col("body")).alias(text),
        F.coalesce(F.size(held), F.lit(0)).cast("long").alias("n_lines"),
        F.when(found, F.size(held) - F.size(left)).otherwise(0).cast("long").alias("n_removed"))


def clean_lines(spark: SparkSession, root: str, min_sites: int = 10) -> DataFrame:
    """All documents without the lines that occur in ten or more sources."""
    return remove_widespread_lines(documents(spark, root), min_sites)
