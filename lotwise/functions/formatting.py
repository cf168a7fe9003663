"""Brazilian display formats: 'R$ 1.234,56', '1.50x', '12.345'; null shows '-'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _swap_separators(col: Column) -> Column:
    return F.translate(col, ",.", ".,")


def brl(value: Column, decimals: int = 2) -> Column:
    """'R$ ' + value with '.' thousands and ',' decimals; rounding half to even."""
    return F.when(value.isNull(), "-").otherwise(
        F.concat(F.lit("R$ "), _swap_separators(F.format_number(value, decimals))))


def ratio_x(value: Column, decimals: int = 2) -> Column:
    plain = F.regexp_replace(F.format_number(value, decimals), ",", "")
    return F.when(value.isNull(), "-").otherwise(F.concat(plain, F.lit("x")))


def count_n(value: Column) -> Column:
    return F.when(value.isNull(), "-").otherwise(_swap_separators(F.format_number(value, 0)))


def percent(share: Column) -> Column:
    """A share such as 0.123 as '12.3%'; '-' when it is null."""
    return F.coalesce(F.concat(F.format_string("%.1f", F.round(share * 100, 1)),
                               F.when(share.isNotNull(), "%")), F.lit("-"))
