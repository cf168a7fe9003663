"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of equal source, language and topic.  The cells' token
weights are raked: scaled to the target share of each source, then of each language,
then of each topic, and again, until all three fit.  A document is then drawn with a
probability in proportion to its cell's weight per token, scaled so that a stated share
of all tokens stays.

Raking works on one row per cell; documents are only joined to their cell's factor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.scratch import Scratch

MARGINS = ("source", "lang", "topic")
TURNS, TURNS_WRITTEN, CLOSE = 40, 5, 1e-3
#: No cell's weight falls below this part of what its own targets, taken one by one, would give it.
LEAST = 0.5
#: Share of all tokens that a corpus' mix keeps.
KEEP = 0.6


def form_of(text: Column) -> Column:
    """A coarse topic by form: code, table, notice, list, or prose."""
    return (F.when(text.rlike(r"(?m)^\s*(def |class |import |function |#include|public |return )"), "code")
            .when(text.contains(" | "), "table")
            .when(text.rlike(r"(?i)\b(licen[sc]e|copyright|all rights reserved)\b"), "notice")
            .when(text.rlike(r"(?m)^\s*([-*•]|[0-9]+[.)]) "), "list").otherwise("prose"))


def tempered(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares of one margin: the natural ones raised to ``power`` (1 keeps, 0 evens out)."""
    natural = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
    total = natural.agg(F.sum("share").alias("all"))
    return natural.join(F.broadcast(total)).select(margin, (F.col("share") / F.col("all")).alias(f"to_{margin}"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], scratch: Scratch) -> DataFrame:
    """``cells`` (margins, tokens) with ``weight``, whose sums over each margin fit its target.

    ``targets`` holds, by margin, a table (margin, to_<margin>) of shares that add up to 1.
    Cells without a target get no weight.  Where targets contradict each other, as when a
    language occurs in one source only, they give way before a cell falls under ``LEAST``.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    floor = F.col("tokens") / total * LEAST
    for margin, target in targets.items():
        cells = cells.join(target, margin, "left").fillna(0.0, [f"to_{margin}"])
        floor = floor * F.col(f"to_{margin}") * total / F.sum("tokens").over(Window.partitionBy(margin))
    cells = scratch.write(cells.withColumn("weight", F.col("tokens").cast("double")).withColumn("floor", floor), "cells-0")
    for turn in range(TURNS_WRITTEN, TURNS + 1, TURNS_WRITTEN):
        for _ in range(TURNS_WRITTEN):
            for margin in targets:
                held = F.sum("weight").over(Window.partitionBy(margin))
                cells = cells.withColumn("weight", F.when(held > 0, F.col("weight") * F.col(f"to_{margin}") / held)
                                         .otherwise(0.0))
            cells = cells.withColumn("weight", F.greatest("weight", "floor"))
        cells = scratch.write(cells, f"cells-{turn}")
        scratch.drop(f"cells-{turn - TURNS_WRITTEN}")
        gaps = [cells.groupBy(m).agg(F.abs(F.sum("weight") - F.first(f"to_{m}")).alias("gap")) for m in targets]
        if max(g.agg(F.max("gap")).first()[0] or 0 for g in gaps) < CLOSE:
            break
    return cells


def scale_for(factors: DataFrame, keep: float | None) -> float:
    """What to multiply each ``factor`` by so that ``keep`` of all ``tokens`` stay, with chances of 1 at most.

    What a cell can't give beyond its own tokens is spread over the others.
    """
    factors = factors.where("factor > 0")
    most, total = factors.agg(F.max("factor"), F.sum("tokens")).first()
    if keep is None or not most:
        return 1 / (most or 1.0)
    scale = 0.0
    while True:
        full = F.col("factor") * scale >= 1
        whole, rest = factors.agg(F.sum(F.when(full, F.col("tokens")).otherwise(0)),
                                  F.sum(F.when(full, 0.0).otherwise(F.col("factor") * F.col("tokens")))).first()
        if not rest:
            return scale
        wider = (keep * total - whole) / rest
        if wider <= scale * (1 + 1e-6):
            return scale
        scale = wider


def mix(docs: DataFrame, power: float = 0.9, targets: dict[str, DataFrame] | None = None,
        seed: int = 17, keep: float | None = None) -> DataFrame:
    """``docs`` with ``topic``, ``tokens``, ``probability`` and ``sampled``.

    Tokens are words.  Targets are the tempered natural shares unless given.  ``keep`` is
    the share of tokens to keep; cells too small for their part of it are drawn whole.
    Without it, the most wanted cell is drawn whole and the others in proportion, which
    meets the targets exactly but lets one small cell set the size of the sample.
    Documents are drawn by a hash of id and text: equal input gives an equal sample.  Null sources and languages form cells of
    their own, and texts without words have probability 1.  Columns of the added names
    are replaced.
    """
    added = ("topic", "tokens", "probability", "sampled")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    text = F.coalesce("text", F.lit(""))
    keys = [F.coalesce(F.col(m).cast("string"), F.lit("\u0000")).alias(m) for m in MARGINS[:2]]
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    rows = docs.select(F.struct(*kept).alias("row"), draw.alias("draw"), *keys, form_of(text).alias("topic"),
                       F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"))
    scratch = Scratch(docs.sparkSession, "mixing")
    cells = scratch.write(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "counted")
    weighed = rake(cells, targets or {m: tempered(cells, m, power) for m in MARGINS}, scratch)
    factor = weighed.select(*MARGINS, "tokens", (F.col("weight") / F.col("tokens")).alias("factor"))
    scale = scale_for(factor, keep)
    chance = F.when(F.col("tokens") == 0, 1.0).otherwise(
        F.least(F.coalesce(F.col("factor") * scale, F.lit(0.0)), F.lit(1.0)))
    return (rows.join(factor.drop("tokens"), list(MARGINS), "left")
            .select("row.*", "topic", "tokens", chance.alias("probability"), (F.col("draw") < chance).alias("sampled")))
