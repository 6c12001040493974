"""Exact decimal rounding of doubles, as JVM-side column expressions.

Money, ratings and distances arrive as doubles. They are narrowed to decimals
by rounding the double's *exact binary value*, halves away from zero: 1.005 is
stored as 1.00499999999999989..., so it becomes 1.00, while 0.125 (exact in
binary) becomes 0.13.

Spark's own double-to-decimal cast rounds the shortest decimal text of the
double instead ("1.005" -> 1.01). The two only disagree when that text sits
exactly on a half step at the target scale. For those rows the sign of
``exact(x) - half_step`` is decided without rounding error with a Veltkamp
split: ``x = hi + lo`` where both halves have at most 27 significant bits, so
``hi * 10**(s+1)`` and ``lo * 10**(s+1)`` are exact doubles (10**(s+1) = 2**k * 5**k
has few significant bits), ``hi * m - step`` is exact by Sterbenz's lemma, and
the sign of a two-term sum is always right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = float(2 ** 27 + 1)


def round_half_away(x: Column | str, scale: int, precision: int = 38) -> Column:
    """Round a double column to ``decimal(precision, scale)`` from its exact value.

    Works for scales 0 to 8 and magnitudes below 1e15; NULL stays NULL.
    """
    if not 0 <= scale <= 8:
        raise ValueError("scale must be between 0 and 8")
    x = F.col(x) if isinstance(x, str) else x
    x = x.cast("double")
    # Spark's cast: shortest decimal text of x, rounded half up at `scale`.
    spark_rounded = x.cast(f"decimal({precision},{scale})")
    # The shortest text itself, with room for its extra digits.
    text_value = x.cast("decimal(38,18)")
    mult = 10 ** (scale + 1)
    steps = text_value * F.lit(mult)                      # decimal, exact
    on_half = (steps == F.floor(steps)) & (F.pmod(F.abs(steps), F.lit(10)) == 5)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    diff = (hi * F.lit(float(mult)) - steps.cast("double")) + lo * F.lit(float(mult))
    # toward zero when |exact(x)| is below the half step
    below_half = on_half & (F.signum(diff) * F.signum(x) < 0)
    unit = F.lit(1).cast(f"decimal({precision},{scale})") / F.lit(10 ** scale)
    correction = (F.signum(x).cast(f"decimal({precision},{scale})") * unit).cast(
        f"decimal({precision},{scale})")
    return F.when(below_half, (spark_rounded - correction).cast(f"decimal({precision},{scale})")) \
        .otherwise(spark_rounded)


def to_cents(x: Column | str, precision: int = 10) -> Column:
    """A double amount narrowed to ``decimal(precision, 2)``."""
    return round_half_away(x, 2, precision)
