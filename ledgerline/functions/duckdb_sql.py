"""DuckDB SQL text for the expressions in this package, used by the test SQL.

Each query that has a plain-SQL statement of its result keeps it beside its
code; these helpers spell the shared expressions (exact rounding, cleaning,
simple upper case) the same way everywhere.
"""

from __future__ import annotations

from decimal import Decimal


def exact_round(expr: str, scale: int, precision: int = 38) -> str:
    """Round a DOUBLE expression to DECIMAL(precision, scale) from its exact value.

    DuckDB's own cast multiplies by 10**scale in floating point first, which
    moves some values across a half step; this mirrors the exact rule.
    """
    m = 10 ** (scale + 1)
    e = f"({expr})::DOUBLE"
    d18 = f"(({e})::VARCHAR::DECIMAL(38,18))"
    steps = f"({d18} * {m})"
    r0 = f"round({d18}, {scale})::DECIMAL({precision},{scale})"
    hi = f"(({e}) * 134217729.0 - (({e}) * 134217729.0 - ({e})))"
    lo = f"(({e}) - {hi})"
    diff = f"(({hi} * {float(m)} - {steps}::DOUBLE) + {lo} * {float(m)})"
    unit = Decimal(1).scaleb(-scale)
    return (f"(CASE WHEN {steps} = floor({steps}) AND abs({steps}) % 10 = 5 "
            f"AND sign({diff}) * sign({e}) < 0 "
            f"THEN ({r0} - sign({e}) * {unit})::DECIMAL({precision},{scale}) ELSE {r0} END)")


def clean(expr: str) -> str:
    """Lower-case, trim the space characters, blank to NULL."""
    return f"nullif(trim(lower({expr})), '')"


def upper_tag(expr: str) -> str:
    return f"upper({expr})"
