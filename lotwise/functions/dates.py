"""Dates written in free text: ISO ``yyyy-MM-dd`` or ``dd/MM/yyyy`` anywhere in a value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
BR_DATE = "[0-9]{2}/[0-9]{2}/[0-9]{4}"


def _iso(col: Column) -> Column:
    return F.regexp_substr(col, F.lit(ISO_DATE))


def _br(col: Column) -> Column:
    return F.regexp_substr(col, F.lit(BR_DATE))


def find_date(col: Column, br_first: bool = False) -> Column:
    """First date pattern found in the text, ISO first unless ``br_first``.

    The first pattern that is present decides: when it is not a real calendar
    date the result is null and the other pattern is not tried.
    """
    iso, br = _iso(col), _br(col)
    iso_d = F.try_to_date(iso, "yyyy-MM-dd")
    br_d = F.try_to_date(br, "dd/MM/yyyy")
    if br_first:
        return F.when(br.isNotNull(), br_d).otherwise(iso_d)
    return F.when(iso.isNotNull(), iso_d).otherwise(br_d)


def first_non_empty(*cols: Column) -> Column:
    """First value that is neither null nor the empty string."""
    return F.coalesce(*[F.when(c != "", c) for c in cols])
