"""Mixing sources to target weights by balanced sampling.

Sampling uses the cube method of Deville and Tillé, "Efficient balanced sampling" (2004).
Every document starts with an inclusion probability for one extra copy. The flight phase updates
these probabilities in a random walk that preserves each source's expected word and document counts,
until nearly all are 0 or 1. The landing phase rounds the rest.

For a large source, the flight phase runs per block, and the undecided documents are then merged
into new blocks for the next pass.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pulsefold.llm.texts import map_texts
from pulsefold.operators.ranks import rank_values
from pulsefold.storage import materialize

# The flight phase stops at this many undecided documents; the landing phase tries every rounding.
LANDING_SIZE = 12
_TOLERANCE = 1e-9


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `(source, weight)`, assigning `cycle` round-robin in code point order, nulls last."""
    sources = docs.select("source").distinct()
    keyed = sources.selectExpr(
        "0 AS corpus", "struct(source IS NULL AS last, source) AS place"
    )
    weight = get(
        lit([float(w) for w in cycle]), (col("below") % len(cycle)).cast("int")
    )
    return rank_values(keyed, ["corpus"], "place").select(
        "place.source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    block_docs: int = 4096,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of `share` times the corpus word count is allocated to the sources by weight. Each
    target is capped at `max_repeats` times its source's word count, and the excess is redistributed
    to the other sources, again by weight.

    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    A null text has no words. Every row is a separate sampling unit, even with a null or duplicate
    id. Other columns are ignored. The result depends on the rows and `seed`, not on partitioning.

    Args:
        docs: `doc_id`, `text` and `source`.
        weights: `(source, weight)`. Multiple rows for the same source are summed.
        block_docs: Approximate number of documents per flight-phase block.

    Returns:
        Per row: `doc_id`, `source`, `size` (word count), `source_size`, the source's `target`,
        `copies`, `taken` (size times copies), and a `fingerprint` for `apply_mix`.
    """
    if block_docs < 2 * LANDING_SIZE:
        raise ValueError(f"block_docs must be at least {2 * LANDING_SIZE}")
    size = map_texts(
        lambda texts: [[len(text.split()) for text in texts]], "size long"
    )["size"]
    doc_sizes = materialize(
        docs.select("doc_id", _stratum(), _fingerprint(), size.alias("size"))
    )
    sources = _with_targets(doc_sizes, weights, share, max_repeats)
    n_blocks = sources.agg(F.max(ceil(col("n_docs") / block_docs))).first()[0] or 1

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    seeded_hash = xxhash64("fingerprint", lit(seed))
    units = doc_sizes.join(sources, "stratum").withColumns(
        {
            "certain": floor(rate),
            "chance": rate - floor(rate),
            "draw": seeded_hash,
            "block": pmod(seeded_hash, ceil(col("n_docs") / block_docs)),
        }
    )
    is_undecided = expr("chance > 0 AND chance < 1")
    decided = units.filter(~is_undecided)
    fan_in = block_docs // LANDING_SIZE
    while n_blocks > 1:
        sampled = materialize(
            _sample_blocks(units.filter(is_undecided), seed, n_blocks)
        )
        decided = decided.unionByName(sampled.filter(~is_undecided))
        units = sampled.withColumn("block", expr(f"block div {fan_in}"))
        n_blocks = -(-n_blocks // fan_in)
    decided = decided.unionByName(
        _sample_blocks(units.filter(is_undecided), seed, n_blocks)
    )

    copies = col("certain") + col("chance").cast("long")
    return decided.select(
        "doc_id",
        "stratum.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
        "fingerprint",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of `docs` according to `plan`, splitting copies among duplicate rows."""
    join_key = struct("doc_id", "fingerprint").alias("key")
    copy_counts = plan.groupBy(join_key).agg(
        expr("sum(copies) AS total"), expr("count(*) AS twins")
    )
    rows = docs.select("doc_id", _fingerprint(), struct("*").alias("row")).select(
        join_key, "row"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        rows.join(copy_counts.filter("total > 0"), "key")
        .withColumn("twin", row_number)
        .withColumn(
            "copy",
            expr("explode(array_repeat(0, int((total + twins - twin) div twins)))"),
        )
        .select("row.*")
    )


def _stratum():
    # Wrap the source in a struct to make the join key null-safe.
    return struct(col("source").cast("string").alias("source")).alias("stratum")


def _fingerprint():
    return xxhash64("doc_id", "source", "text").alias("fingerprint")


def _with_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute word targets by water-filling, so uncapped sources absorb the remaining budget."""
    source_weights = weights.groupBy(_stratum()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("stratum")
        .agg(expr("sum(size) AS source_size"), expr("count(*) AS n_docs"))
        .join(source_weights.filter("weight > 0"), "stratum", "left")
        .fillna({"weight": 0.0})
    )
    weight = col("weight")
    cap = col("source_size") * max_repeats
    level = 0.0
    while True:
        is_capped = weight * level > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(weight * level, cap)).drop(
                "weight"
            )
        level = next_level


def _sample_blocks(units: DataFrame, seed: int, n_blocks: int) -> DataFrame:
    """Run the flight phase on each block, then the landing phase if each source has one block."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("draw", "ascending")])
        rng = np.random.default_rng(
            [n % 2**64 for n in (seed, n_blocks, block["draw"][0].as_py())]
        )
        sizes = block["size"].to_numpy().astype(float)
        probs = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
        if n_blocks == 1:
            probs = run_landing_phase(probs, sizes, rng)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probs)
        )

    # Without this, Spark reuses the partitioning by source and sends a source's blocks to one task.
    repartitioned = units.repartition("stratum", "block")
    return repartitioned.groupBy("stratum", "block").applyInArrow(
        sample_block, units.schema.toNullable()
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve inclusion probabilities to 0 or 1 until at most `LANDING_SIZE` remain undecided.

    This preserves the word and document totals and each probability's expected value. Any three
    documents have a direction that changes neither total: the cross product of their sizes with
    (1, 1, 1). Disjoint triples are updated together, each taking the largest feasible step along
    its direction, which resolves at least one of the three.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > LANDING_SIZE:
        n_triples = min(len(undecided) // 3, len(undecided) - LANDING_SIZE)
        triples = undecided[: 3 * n_triples].reshape(-1, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probs[triples]
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(n_triples) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the undecided probabilities, minimizing word count error, then document count error.

    The target takes priority, so these few inclusion probabilities hold only approximately.
    """
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    deltas = roundings - probs[undecided]
    word_error = abs(deltas @ sizes[undecided])
    doc_error = abs(deltas.sum(axis=1))
    best = np.lexsort(
        (rng.random(len(roundings)), doc_error.round(6), word_error.round(6))
    )[0]
    rounded = probs.copy()
    rounded[undecided] = roundings[best]
    return rounded
