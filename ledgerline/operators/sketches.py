"""Bounded-memory approximate aggregates: distinct counts and quantiles.

* Distinct counts use a mergeable HLL sketch (Apache DataSketches, lgK 14,
  16 KiB per group at most). Small groups stay in the sketch's exact list and
  set modes, so their estimate is the exact count; large groups are within
  about 1% (one standard error is 0.8%).
* Quantiles use Spark's Greenwald-Khanna summary: each returned value is an
  actual value of the group whose rank is within ``n / accuracy`` of the
  exact rank ``ceil(q * n)``.

Both aggregate partially on the map side, so a hot group costs one sketch
per task, not a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("double")


def approx_distinct_by(df: DataFrame, group_cols, value: str, name: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(approx_distinct(value).alias(name))


def approx_quantiles_by(df: DataFrame, group_cols, value: str, quantiles: dict[str, float],
                        count_name: str | None = None, dtype: str | None = None,
                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: approximate quantiles of ``value`` (NULLs ignored), optionally the count."""
    probs = list(quantiles.values())
    aggs = [F.percentile_approx(value, probs, accuracy).alias("_q")]
    if count_name:
        aggs.append(F.count(value).alias(count_name))
    out = df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(*aggs)
    cols = list(group_cols) + ([count_name] if count_name else [])
    qs = []
    for i, name in enumerate(quantiles):
        q = F.col("_q")[i]
        qs.append((q.cast(dtype) if dtype else q).alias(name))
    return out.select(*cols, *qs)
