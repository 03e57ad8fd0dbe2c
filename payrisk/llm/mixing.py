"""Mix sources to tempered weights by repeating documents of the rarer ones."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from payrisk.llm.text import words
from payrisk.session import written

#: Blocks that a source's documents are dealt into; the last, partial pass
#: over a source takes whole blocks. A power of two.
BLOCKS = 256
#: Exponents tried at once, so that a round halves the interval four times.
STEPS = 16


def _tried(sources: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """For every exponent the entropy in bits of the tempered weights and the
    repetitions of the most repeated source while every source runs once at least."""
    share = F.col("share")
    aggregates = []
    for i, a in enumerate(exponents):
        p = F.pow(share, F.lit(a))
        aggregates += [F.sum(p).alias(f"z{i}"), F.sum(p * F.log2(p)).alias(f"l{i}")]
    r = sources.agg(F.min("share").alias("low"), F.max("share").alias("high"), *aggregates).first()
    return [(math.log2(r[f"z{i}"]) - r[f"l{i}"] / r[f"z{i}"], (r.high / r.low) ** (1 - a)) for i, a in enumerate(exponents)]


def fit_exponent(
    sources: DataFrame, entropy: float | None = None, repetitions: float | None = None, rounds: int = 6
) -> float:
    """Exponent in 0 to 1 for the ``share`` of every source.

    Bisection for the largest exponent whose weights reach ``entropy`` bits,
    or the smallest that repeats no source more than ``repetitions`` times;
    with both, the repetition limit wins. An entropy out of reach gives 0,
    equal weights. Every trial is one aggregation over the sources.
    """
    def search(good) -> float:
        # good(measures) holds from some exponent upwards.
        low, high = 0.0, 1.0
        if good(_tried(sources, [low])[0]):
            return low
        for _ in range(rounds):
            grid = [low + (high - low) * k / STEPS for k in range(1, STEPS)]
            fits = [good(m) for m in _tried(sources, grid)]
            first = fits.index(True) if True in fits else len(grid)
            low, high = ([low] + grid)[first], (grid + [high])[first]
        return high

    least = search(lambda m: m[1] <= repetitions) if repetitions is not None else 0.0
    if entropy is None:
        return least
    return max(least, search(lambda m: m[0] < entropy))


def mix_sources(
    docs: DataFrame, entropy: float | None = None, repetitions: float | None = 2.0, seed: int = 17, tokens: Column | None = None
) -> DataFrame:
    """Rows of ``docs`` as often as the mix needs them, with three new columns.

    Every source (``source``; null is a source too) gets a weight in
    proportion to its share of all tokens to the power ``fit_exponent`` finds.
    The budget of tokens is the smallest at which no source falls short of one
    whole pass, so no document is lost. A source runs through its documents in
    whole passes; the tokens left of its budget are filled by whole blocks in
    an order of their own. ``tokens`` measures a document; by default it
    counts words.

    Adds mix_pass (0 for the first), mix_weight (the source's share of the
    budget) and mix_place (0 to 1: sorted by it, the sources interleave by
    weight and each pass is a new permutation). Columns of ``docs`` so named
    are replaced. Documents without tokens appear once. Repeated rows are
    mixed as rows of their own if their ids differ, else side by side.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if not c.lower().startswith("mix_")]
    size = F.size(words(F.col("text"))) if tokens is None else tokens
    row = docs.select(
        F.struct(*kept).alias("row"), F.col("source").alias("mix_source"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int").alias("block"),
    )
    blocks = written(
        docs.select("source", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int").alias("block"), size.cast("double").alias("n"))
        .groupBy("source", "block").agg(F.sum("n").alias("tokens"))
    )
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    everything = totals.agg(F.sum("tokens")).first()[0] or 1.0
    shares = totals.withColumn("share", F.col("tokens") / everything)
    exponent = fit_exponent(shares, entropy, repetitions) if not shares.isEmpty() else 1.0
    sums = shares.agg(F.sum(F.pow("share", F.lit(exponent))).alias("z"), F.max("share").alias("high")).first()
    repeat = F.pow(F.col("share") / F.lit(sums.high or 1.0), F.lit(exponent - 1.0))

    # A partial pass takes the blocks first in its order while they fit its budget.
    plan = shares.select(
        F.col("source").alias("of"), repeat.alias("repeat"), F.floor(repeat + 1e-9).cast("int").alias("whole"),
        (F.pow("share", F.lit(exponent)) / F.lit(sums.z or 1.0)).alias("weight"), (F.col("tokens") * (repeat % 1)).alias("rest"),
    )
    order = W.partitionBy("source").orderBy("turn")
    taken = (
        blocks.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("turn", _turn(F.col("block"), F.col("whole"), seed))
        .withColumn("filled", F.sum("tokens").over(order))
        .groupBy("of", "repeat", "whole", "weight").agg(F.sum((F.col("filled") <= F.col("rest")).cast("int")).alias("blocks"),
                                                        F.max(F.when(F.col("filled") <= F.col("rest"), F.col("turn"))).alias("last"))
    )
    copies = F.coalesce("whole", F.lit(1)) + F.when(_turn(F.col("block"), F.col("whole"), seed) <= F.col("last"), 1).otherwise(0)
    mixed = row.join(taken, F.col("mix_source").eqNullSafe(F.col("of")), "left").select(
        "row", "block", "repeat", "weight", F.explode(F.sequence(F.lit(0), copies - 1)).alias("mix_pass")
    )
    within = F.pmod(F.xxhash64("row.doc_id", "mix_pass", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = (F.col("mix_pass") + (_turn(F.col("block"), F.col("mix_pass"), seed) + within) / BLOCKS) / F.greatest(
        F.coalesce("repeat", F.lit(1.0)), F.col("mix_pass") + 1.0)
    return mixed.select(
        "row.*", "mix_pass", F.coalesce("weight", F.lit(0.0)).alias("mix_weight"), place.alias("mix_place")
    )


def _turn(block: Column, run: Column, seed: int) -> Column:
    """Place of a block in the order of pass ``run``: an odd multiplier and a
    shift drawn from the pass permute the numbers below ``BLOCKS``."""
    h = F.xxhash64(run.cast("int"), F.lit(seed))
    odd = F.pmod(h, F.lit(BLOCKS // 2)) * 2 + 1
    shift = F.pmod(F.shiftrightunsigned(h, 16), F.lit(BLOCKS))
    return ((block * odd + shift) % BLOCKS).cast("int")
