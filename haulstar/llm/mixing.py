"""Temperature mixing of sources, in DataFrame functions only.

Source shares of the corpus are raised to a common exponent and normalised: 1 keeps the natural
mixture, 0 makes all sources equal. The exponent is found by repeated section of its range, so that
the mixture meets a target entropy or keeps the smallest source within a number of epochs. The
weights then become token budgets. A source's budget is spent in epochs; every epoch goes through
its documents in a new permutation of blocks, and the last one stops where the budget ends.

A null source counts as one source of its own. Null and empty texts have size 0; they are drawn with
every whole epoch. An empty table gives an empty result. Repeated rows are separate documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.llm.shared import checkpointed

SECTIONS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _unit(*parts: Column) -> Column:
    """A number in [0, 1) that follows from the parts."""
    return F.pmod(F.xxhash64(*parts), F.lit(2**52)) / F.lit(float(2**52))


def exponent(sizes: DataFrame, max_epochs: float | None = None, entropy: float | None = None, rounds: int = 6) -> float:
    """The largest exponent whose mixture has at least ``entropy`` nats, or the smallest one that
    repeats no source more than ``max_epochs`` times when every document is drawn at least once.

    Each round compares sixteen exponents in one aggregate over the sources and keeps the section in
    which the condition changes.
    """
    if (max_epochs is None) == (entropy is None):
        raise ValueError("give either max_epochs or entropy")
    low, high = 0.0, 1.0
    for _ in range(rounds):
        steps = [low + (high - low) * k / SECTIONS for k in range(SECTIONS + 1)]
        power = F.pow("share", F.col("e"))
        at = (sizes.where("share > 0").withColumn("e", F.explode(F.array(*map(F.lit, steps)))).groupBy("e")
              .agg(F.sum(power).alias("z"), F.sum(power * F.log(power)).alias("s"),
                   F.max(F.col("share") / power).alias("most"), F.min(F.col("share") / power).alias("least")).collect())
        if not at:
            return 1.0
        if entropy is None:
            met = sorted(r.e for r in at if r.most / r.least <= max_epochs)
            high = met[0] if met else 1.0
            low = max((e for e in steps if e < high), default=0.0)
        else:
            met = sorted(r.e for r in at if math.log(r.z) - r.s / r.z >= entropy)
            low = met[-1] if met else 0.0
            high = min((e for e in steps if e > low), default=1.0)
    return high if entropy is None else low


def mix(docs: DataFrame, source_col: str = "source", size: Column | None = None, id_col: str = "doc_id",
        max_epochs: float | None = 2.0, entropy: float | None = None, budget: int | None = None, seed: int = 0,
        draw_col: str = "draw") -> DataFrame:
    """The drawn documents, all their columns kept, plus a struct ``draw_col`` (an input column of that name gives way) with

    ``epoch`` (from 1), ``size``, the source's ``weight`` and ``position``: sorting by position in
    [0, 1) interleaves the sources by weight.

    ``size`` counts a document's tokens (words by default). ``budget`` is the total to draw; without
    it the budget is the least that draws every document at least once.
    """
    size = word_count(F.col("text")) if size is None else size
    kinds = docs.select(F.struct(F.col(source_col).alias("name")).alias("source"), size.alias("size"))
    sizes = kinds.groupBy("source").agg(F.sum("size").alias("total"), F.count("*").alias("many"))
    sizes = checkpointed(sizes)
    whole = sizes.agg(F.sum("total")).first()[0] or 1
    sizes = sizes.withColumn("share", F.col("total") / F.lit(float(whole)))
    e = exponent(sizes, None if entropy is not None else max_epochs, entropy)
    power = F.when(F.col("share") > 0, F.pow("share", F.lit(e))).otherwise(0.0)
    z, reach = sizes.agg(F.sum(power), F.max(F.when(F.col("share") > 0, F.col("share") / power))).first() or (1.0, 1.0)
    scale = float(budget) / z if budget is not None else float(whole) * (reach or 1.0)
    # a source of n documents has about sqrt(n) blocks of sqrt(n) documents: neither grows large
    plan = sizes.select("source", "total", (power / F.lit(z or 1.0)).alias("weight"),
                        F.when(F.col("total") > 0, power * F.lit(scale) / F.col("total")).otherwise(1.0).alias("epochs"),
                        F.ceil(F.sqrt("many")).alias("blocks"))
    # drawing a source whole must not fail by the last bit of a quotient
    plan = plan.withColumn("epochs", F.when(F.abs(F.col("epochs") - F.round("epochs")) < 1e-9, F.round("epochs"))
                           .otherwise(F.col("epochs")))

    kept = [F.col(f"`{c}`") for c in docs.columns if c != draw_col]
    rows = docs.select(F.struct(*kept).alias("doc"), F.struct(F.col(source_col).alias("name")).alias("source"),
                       size.alias("size"), F.xxhash64(F.col(id_col), F.lit(seed)).alias("h"))
    blocked = rows.join(F.broadcast(plan) if sizes.count() <= 10_000 else plan, "source").withColumn(
        "block", F.pmod("h", "blocks"))
    blocks = (blocked.groupBy("source", "block", "epochs", "total").agg(F.sum("size").alias("held"))
              .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil("epochs").cast("int"))))
              .withColumn("turn", F.xxhash64("block", "epoch", F.lit(seed)))
              .selectExpr("source", "block", "epoch", "epochs", "held",
                          "sum(held) over (partition by source, epoch order by turn, block) - held as skipped",
                          "(epochs - epoch + 1) * total as room"))
    # a whole epoch takes every block; the last one is cut inside a single block per source
    whole_epoch = F.col("epochs") - F.col("epoch") + 1 >= 1
    fits = blocks.withColumn("cut", ~whole_epoch & (F.col("skipped") + F.col("held") > F.col("room"))).where(
        whole_epoch | (F.col("skipped") < F.col("room"))).select("source", "block", "epoch", "held", "skipped", "room", "cut")
    drawn = blocked.join(fits, ["source", "block"]).withColumn("u", _unit(F.col("h"), F.col("epoch")))
    full = drawn.where("not cut").withColumn("at", F.expr("skipped + u * held"))
    part = drawn.where("cut").withColumn("at", F.expr(
        "skipped + sum(size) over (partition by source, block, epoch order by u, h rows unbounded preceding) - size")).where(
        "at + size <= room")
    position = (F.col("epoch") - 1 + F.col("at") / F.greatest("total", F.lit(1))) / F.col("epochs")
    return full.unionByName(part).select(
        "doc.*", F.struct("epoch", "size", "weight", position.alias("position")).alias(draw_col))
