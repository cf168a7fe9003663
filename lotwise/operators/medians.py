"""Exact interpolated medians without gathering a whole group in one task.

``F.median`` buffers every value of a group, and the groups here are labels
(a material, a band, a hot buyer) that can hold a large share of all rows.
``grouped_medians`` computes the same exact, interpolated median in two
aggregations that both combine map-side:

1. per group: the count n of non-null values and two quantile-sketch bounds
   lo and hi just below and above the middle (the sketch's rank error is at
   most n / ``SKETCH_ACCURACY``);
2. per group: how many values lie below lo and how many equal lo and hi, the
   nearest values outside, and the sorted values strictly between them, about
   ``6 n / SKETCH_ACCURACY`` values.

Ties at the bounds are counted, never collected, so a value repeated millions
of times costs nothing.  The median is then read at ranks floor((n-1)/2) and
ceil((n-1)/2) and interpolated as Spark's ``percentile`` does.  A middle rank
outside the bounds would be a wrong result, so it raises an error.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 100000
_DELTA = 3.0 / SKETCH_ACCURACY


def _value_at(rank: Column, name: str) -> Column:
    """The value at a 0-based rank, from the counts and values kept around the middle."""
    def c(part):
        return F.col(f"{name}__{part}")

    from_inner = rank - c("below") - c("at_lo")
    from_hi = from_inner - F.size(c("inner"))
    return (F.when(rank == c("below") - 1, c("under"))
            .when((rank >= c("below")) & (from_inner < 0), c("lo"))
            .when((from_inner >= 0) & (from_hi < 0),
                  F.try_element_at(c("inner"), (from_inner + 1).cast("int")))
            .when((from_hi >= 0) & (from_hi < c("at_hi")), c("hi"))
            .when(from_hi == c("at_hi"), c("over"))
            .otherwise(F.raise_error(F.lit(f"median of {name} lies outside its bounds"))
                       .cast("double")))


def grouped_medians(df: DataFrame, keys: list[str], values: dict[str, Column], aggs=(),
                    few_groups: bool = False) -> DataFrame:
    """Exact interpolated medians of ``values`` (output name -> column) per ``keys`` group.

    Returns one row per group present in ``df`` (one row overall when ``keys``
    is empty) with the keys, the further aggregates ``aggs`` of ``df`` and one
    double column per median; a group with no non-null value gets null.  Set
    ``few_groups`` when the keys are labels of a bounded set: their bounds are
    then broadcast, and no label's rows meet in one task.
    """
    rows = df.withColumns({f"{n}__v": v.cast("double") for n, v in values.items()})
    around = F.array(F.lit(0.5 - _DELTA), F.lit(0.5 + _DELTA))
    stats = rows.groupBy(*keys).agg(*[a for n in values for a in (
        F.count(f"{n}__v").alias(f"{n}__n"),
        F.percentile_approx(f"{n}__v", around, SKETCH_ACCURACY).alias(f"{n}__q"))])
    bounds = stats.select(*[F.col(k).alias(f"{k}__k") for k in keys], *[c for n in values for c in (
        F.col(f"{n}__n"), F.col(f"{n}__q")[0].alias(f"{n}__lo"), F.col(f"{n}__q")[1].alias(f"{n}__hi"))])
    if not keys:
        rows = rows.join(F.broadcast(bounds), how="left")
    else:
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{k}__k")) for k in keys])
        rows = rows.join(F.broadcast(bounds) if few_groups else bounds, same, "left")
    around_middle = []
    for n in values:
        v, lo, hi = F.col(f"{n}__v"), F.col(f"{n}__lo"), F.col(f"{n}__hi")
        around_middle += [
            F.count_if(v < lo).alias(f"{n}__below"),
            F.count_if(v == lo).alias(f"{n}__at_lo"),
            F.count_if((v == hi) & (hi != lo)).alias(f"{n}__at_hi"),
            F.max(F.when(v < lo, v)).alias(f"{n}__under"),
            F.min(F.when(v > hi, v)).alias(f"{n}__over"),
            F.array_sort(F.collect_list(F.when((v > lo) & (v < hi), v))).alias(f"{n}__inner"),
            *[F.max(f"{n}__{c}").alias(f"{n}__{c}") for c in ("n", "lo", "hi")],
        ]
    found = rows.groupBy(*keys).agg(*aggs, *around_middle)
    medians = []
    for n in values:
        middle = (F.col(f"{n}__n") - 1) / 2.0
        low, high = _value_at(F.floor(middle), n), _value_at(F.ceil(middle), n)
        medians.append(F.when(F.col(f"{n}__n") > 0, F.when(F.floor(middle) == middle, low)
                              .otherwise(0.5 * low + 0.5 * high)).alias(n))
    return found.select(*[c for c in found.columns if "__" not in c], *medians)
