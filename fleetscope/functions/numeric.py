"""Exact decimal arithmetic: truncation toward zero and half-up rounding of ratios.

Reports in this package truncate like ``bc`` and MySQL's ``truncate()``, so they never go
through doubles or rounded decimal quotients: ratios are computed on scaled values with
``div``, which divides exactly and truncates toward zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trunc_ratio(num_sql: str, den_sql: str, scale: int, out_type: str) -> Column:
    """``num / den`` truncated toward zero to ``scale`` decimals; NULL when ``den`` is 0 or NULL.

    Arguments are SQL expressions over the frame's columns.
    """
    factor = 10 ** scale
    return F.expr(
        f"cast(cast((cast(({num_sql}) as decimal(38,8)) * {factor}) div "
        f"nullif(cast(({den_sql}) as decimal(38,8)), 0) as decimal(38,0)) / {factor} as {out_type})")


def round_half_up_ratio(num_sql: str, den: int, scale: int, out_type: str) -> Column:
    """``num / den`` rounded half up (away from zero) to ``scale`` decimals, exactly.

    ``num_sql`` is a SQL expression; ``den`` a positive integer.
    """
    factor = 10 ** scale
    return F.expr(
        f"cast(sign({num_sql}) * cast((cast(abs({num_sql}) as decimal(38,0)) * {2 * factor} + {den}) "
        f"div {2 * den} as decimal(38,0)) / {factor} as {out_type})")
