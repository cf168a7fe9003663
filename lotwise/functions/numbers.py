"""Number parsing: plain decimals, Brazilian number runs and listing money.

Malformed values become null in their own row only; a NaN or an infinity is
never produced, so sorts and comparisons downstream behave.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.text import trim_ws

# Optional sign, digits, optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DOTTED = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def plain_double(col: Column) -> Column:
    """Trimmed text read as a double when it is a plain decimal number, else null."""
    t = trim_ws(col.cast("string"))
    v = t.try_cast("double")
    # An exponent too large for a double would read as infinity: null instead.
    return F.when(t.rlike(PLAIN_DECIMAL) & (F.abs(v) < F.lit(float("inf"))), v)


def br_number(col: Column) -> Column:
    """A run of digits, dots and commas in Brazilian form: '.' dropped, ',' decimal."""
    t = F.replace(F.replace(col, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(t.rlike(_DOTTED), t.try_cast("double"))


def br_money(col: Column) -> Column:
    """Listing price such as 'R$ 1.234,56' or 'R$ -50,00'; text without the leading 'R$' is not trusted."""
    t = trim_ws(col)
    body = F.regexp_replace(F.regexp_replace(t, r"^R\$", ""), r"(?U)\s+", "")
    body = F.replace(F.replace(body, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(t.startswith("R$") & body.rlike("^[+-]?" + _DOTTED[1:]), body.try_cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """num / den, null on a null input or a zero divisor."""
    return F.try_divide(num, F.when(den != 0, den))
