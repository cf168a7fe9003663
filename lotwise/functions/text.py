"""Text folding and matching expressions.

Keyword rules read descriptions in one folded form: Unicode compatibility
decomposition, combining marks removed, upper case.  Spark has no function for
the decomposition, but ships with the ICU library, whose normaliser ``reflect``
can call.  Spark takes such a call for nondeterministic: it runs once, where it
stands, and no filter moves below it.  So filter rows before folding them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WS_RUN = r"(?U)\s+"


def _build_upper_table(limit: int = 0x0250):
    """Lower-to-upper pairs of the Latin ranges where upper case is one character."""
    src, dst, multi = [], [], []
    for cp in range(limit):
        ch = chr(cp)
        up = ch.upper()
        if up == ch:
            continue
        if len(up) == 1:
            src.append(ch)
            dst.append(up)
        else:
            multi.append(ch)
    return "".join(src), "".join(dst), "".join(multi)


_UPPER_SRC, _UPPER_DST, _UPPER_MULTI = _build_upper_table()
_BEYOND_LATIN = "[^\\x00-\\u024F]"


def has_any_char(col: Column, chars: str) -> Column:
    """True when the text holds any of ``chars`` (a translate-and-compare test)."""
    return F.length(F.translate(col, chars, "")) != F.length(col)


def upper(col: Column) -> Column:
    """Upper case, as ``upper``, through a translate table on Latin text.

    Spark's ``upper`` goes through ICU for non-ASCII text, which is several
    times slower than the table; text beyond the Latin ranges, or with a
    letter whose upper case is several characters, still uses ``upper``.
    """
    special = col.rlike(_BEYOND_LATIN) | has_any_char(col, _UPPER_MULTI)
    return F.when(special, F.upper(col)).otherwise(F.translate(col, _UPPER_SRC, _UPPER_DST))


def strip_accents(col: Column) -> Column:
    """Compatibility decomposition with combining marks removed (NFKD minus \\p{M})."""
    decomposed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), col, F.lit(True))
    return F.regexp_replace(decomposed, r"\p{M}+", "")


def fold_upper(col: Column) -> Column:
    """Form read by the feature rules: accents folded and upper case; null is ''."""
    return F.upper(strip_accents(F.coalesce(col, F.lit(""))))


def collapse_ws(col: Column) -> Column:
    """Every run of Unicode white space made one space, then trimmed."""
    return F.trim(F.regexp_replace(col, WS_RUN, " "))


def fold(col: Column) -> Column:
    """Search form of a text: folded, upper case, white space collapsed; null is ''."""
    return collapse_ws(fold_upper(col))


def compact(col: Column) -> Column:
    """White space collapsed and trimmed, case and accents kept; null is ''."""
    return collapse_ws(F.coalesce(col, F.lit("")))


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def blank_to_null(col: Column) -> Column:
    """Null when the value is null or only white space, else the value."""
    return F.when(trim_ws(col) != "", col)


def contains_any(text: Column, terms) -> Column:
    """True when ``text`` contains any of the literal ``terms``."""
    terms = list(terms)
    if not terms:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [text.contains(F.lit(t)) for t in terms])


def norm_join_key(col: Column) -> Column:
    """Upper case with everything outside A-Z and 0-9 removed; empty is null."""
    k = F.regexp_replace(F.upper(col), "[^A-Z0-9]", "")
    return F.when(k != "", k)


def safe_name(col: Column) -> Column:
    """Runs of characters outside A-Za-z0-9_.- replaced by one underscore."""
    return F.regexp_replace(col, r"[^A-Za-z0-9_.\-]+", "_")
