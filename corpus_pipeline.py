"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, root) and returns the documents for the next one;
``root`` is the folder of the input tables, from which the toxicity stage learns.
What a stage returns must be written before the next one begins, as ``run`` does: a stage
first deletes the intermediate tables of the one before it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import exact_dedup, mixing, near_duplicates, pieces, toxicity
from ledgerline.llm.tables import documents, recorded_tables, remove_tables, staged

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_spent: list[str] = []


def stage(function: Stage) -> Stage:
    """Let a stage free the space of its predecessor and remember what it writes itself."""
    @wraps(function)
    def apply(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        remove_tables(spark, _spent)
        with recorded_tables() as made:
            result = function(spark, docs, root)
        _spent.extend(made)
        return result
    return apply


@stage
def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that don't score as toxic."""
    return toxicity.without_toxic(docs, toxicity.learned_model(spark, root))


@stage
def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.unique_documents(docs, exact_dedup.new_index(spark))


@stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


@stage
def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out the documents of each source to meet its target."""
    return mixing.mixed_documents(docs)


@stage
def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of each document of the mix."""
    return pieces.encoded_documents(docs, pieces.model_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take all documents through every stage; the result has each document's piece ids."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"pipeline-{name}")
    return docs
