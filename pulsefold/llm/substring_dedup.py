"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A window is a substring of the given length. Its anchor (minimizer) is the minimum hash of its
shorter, fixed-length substrings, so equal windows have equal anchors. This allows the corpus to be
partitioned without missing duplicates:

1. Windows whose anchor occurs only once cannot be duplicates, so their text is never extracted.
2. The rest are extracted as pieces and grouped by anchor into families. Anchors that first occur
   in the same region share a family, so near-duplicates are shuffled as long pieces.
3. Identical pieces are counted and deduplicated, which limits skew from heavily duplicated text.
4. Families are packed into shards, and one suffix array per shard finds the duplicate windows.

A family too large for one shard is salted into parts that are sorted separately. Each part defers
only its distinct windows to another pass with longer anchors. In the last pass the anchor is the
whole window, so the recursion terminates with bounded task sizes and a complete result.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    collect_set,
    expr,
    lit,
    sort_array,
    struct,
)

from pulsefold.llm import repeat_pieces
from pulsefold.llm.staging import stage
from pulsefold.llm.texts import ROW_KEY, row_key, text_bytes
from pulsefold.operators.skew import join_skewed_aggregate

# An anchor with more occurrences than this gets its own family.
_MAX_SHARING = 64
# Less frequent anchors are grouped by the region of this many bytes in which they first occur.
_HOME_BYTES = 4096


def remove_repeated_spans(
    docs: DataFrame, length: int = 200, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte of `text` covered by a `length`-byte substring that occurs more than once.

    All occurrences are removed, within and across documents, including overlapping ones. Text is
    encoded as UTF-8 and null is treated as empty. Each row is a separate document, so duplicate
    rows count as copies of each other and null ids are allowed. Other columns are ignored.

    Args:
        shard_bytes: Bytes of text per suffix array. Memory usage is about 80 times this value.

    Returns:
        One row per input row with `doc_id`, `n_bytes`, `kept` (the remaining bytes, which may split
        a multi-byte character) and `removed` (the merged spans as `(start, end)` byte offsets).
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    row_id, row_tag = row_key()
    texts = docs.select(
        "doc_id",
        row_id,
        row_tag.cast("long").alias("row_tag"),
        text_bytes().alias("text"),
    )
    anchor_sizes = sorted({max(1, length * 8 // 25), length * 7 // 8, length})
    spans = _find_repeated_spans(
        texts.drop("doc_id"), length, anchor_sizes, shard_bytes
    )
    spans_by_text = spans.groupBy(*ROW_KEY).agg(
        _sorted_set("start", "end").alias("spans")
    )

    remove_spans_udf = arrow_udf(
        repeat_pieces.remove_spans,
        "kept binary, removed array<struct<start: int, end: int>>",
    )
    return (
        texts.join(stage(spans_by_text, "spans"), ROW_KEY, "left")
        .withColumn("rest", remove_spans_udf("text", "spans"))
        .select("doc_id", F.length("text").cast("long").alias("n_bytes"), "rest.*")
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_sizes: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return `(start, end)` spans, keyed by `ROW_KEY`, that cover all repeated windows."""
    anchor_bytes, *remaining_sizes = anchor_sizes
    occurrences = stage(
        _extract_candidate_pieces(texts, length, anchor_bytes), "occurrences"
    )
    keyed_by_hash = occurrences.selectExpr(
        "id AS row_id", "tag AS row_tag", "family", "text"
    )
    deduplicated = keyed_by_hash.groupBy(*ROW_KEY, "family").agg(
        expr("count(*) AS copies"), expr("first(text, true) AS text")
    )
    pieces = stage(deduplicated, "pieces")
    spans = pieces.filter("copies > 1").selectExpr(
        *ROW_KEY, "0 AS start", "length(text) AS end"
    )

    # Skip sorting families in which every piece has a duplicate: they are already fully covered.
    n_parts = ceil(F.sum(F.length("text")) / shard_bytes) if remaining_sizes else lit(1)
    families = pieces.groupBy("family").agg(
        n_parts.alias("parts"), F.min("copies").alias("fewest")
    )
    salted = join_skewed_aggregate(
        pieces, families.filter("fewest = 1"), "family"
    ).selectExpr(
        "xxhash64(family, pmod(row_id, parts)) AS family",
        *ROW_KEY,
        "parts > 1 AS is_split",
        "text",
    )
    find_repeats = partial(repeat_pieces.repeats_in_families, length, shard_bytes)
    shards = salted.repartition("family").sortWithinPartitions("family")
    shard_spans = stage(
        shards.mapInArrow(find_repeats, repeat_pieces.SPAN_SCHEMA), "sorted"
    )
    spans = spans.unionByName(shard_spans.filter("text IS NULL").drop("text"))

    deferred = shard_spans.filter("text IS NOT NULL")
    if not deferred.isEmpty():
        deferred = deferred.selectExpr(
            "*", "row_id AS id", "xxhash64(row_tag, start) AS tag"
        )
        next_texts = deferred.selectExpr("id AS row_id", "tag AS row_tag", "text")
        cross_shard_spans = _find_repeated_spans(
            next_texts, length, remaining_sizes, shard_bytes
        )
        spans = spans.unionByName(
            _map_spans_to_occurrences(deferred, cross_shard_spans)
        )
    return _map_spans_to_occurrences(occurrences, spans)


def _map_spans_to_occurrences(occurrences: DataFrame, spans: DataFrame) -> DataFrame:
    """Convert piece-relative spans to text offsets for each occurrence of the piece `(id, tag)`."""
    piece_spans = spans.selectExpr(
        "row_id AS id", "row_tag AS tag", "start AS first", "end AS last"
    )
    return occurrences.join(piece_spans, ["id", "tag"]).selectExpr(
        *ROW_KEY, "start + first AS start", "start + last AS end"
    )


def _extract_candidate_pieces(
    texts: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Extract the pieces containing windows whose anchor occurs more than once."""
    segment_fn = partial(repeat_pieces.anchored_segments, length, anchor_bytes)
    segments = stage(
        texts.mapInArrow(segment_fn, repeat_pieces.SEGMENT_SCHEMA), "segments"
    )
    region_hash = F.hash(*ROW_KEY, expr(f"start div {_HOME_BYTES}"))
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(expr("sum(occurrences) AS occurrences"), F.min(region_hash).alias("home"))
        .filter("occurrences > 1")
        .selectExpr(
            "anchor", f"if(occurrences > {_MAX_SHARING}, anchor, home) AS family"
        )
    )
    candidates = (
        join_skewed_aggregate(segments, repeated_anchors, "anchor")
        .groupBy(*ROW_KEY)
        .agg(_sorted_set("start", "windows", "family").alias("segments"))
    )
    cut_fn = partial(repeat_pieces.cut_pieces, length)
    return texts.join(stage(candidates, "wanted"), ROW_KEY).mapInArrow(
        cut_fn, repeat_pieces.PIECE_SCHEMA
    )


def _sorted_set(*columns: str):
    # The size of the collected set is bounded by the length of a single text.
    return sort_array(collect_set(struct(*columns)))
