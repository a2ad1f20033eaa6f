"""Scoring documents by masked pseudo-likelihood, using a network trained on the corpus itself.

The score follows Salazar et al., "Masked Language Model Scoring" (2020): mask each word in turn and
sum the log-probabilities given the left and right context. Training uses local SGD with model
averaging. The corpus is sharded, each round trains one replica per shard of that round's data, and
Spark averages the replicas. Every document is used, regardless of corpus size. A replica's weight
deltas are several times the size of its input text, so large rounds train replicas in waves and
retain only the averaged deltas between waves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    exp,
    explode_outer,
    expr,
    lit,
    log,
    pmod,
    sha2,
    struct,
    try_divide,
    unhex,
    xxhash64,
)

from pulsefold.llm.sharing import share
from pulsefold.llm.staging import in_turn, scratch_folder, stage, stage_at
from pulsefold.llm.texts import (
    batch_rows,
    chunked,
    map_texts,
    text_bytes,
    with_struct_fields,
)
from pulsefold.llm.window_network import Shape, WeightDeltas, WindowNetwork
from pulsefold.llm.words import ALPHANUMERIC, WordIndex, Words, split_words
from pulsefold.storage import Folder, make_unique_path

# All out-of-vocabulary words share this id.
_RARE_WORD_ID = 0
# Pseudocount for words that never occur in the training corpus.
_UNSEEN_PSEUDOCOUNT = 0.5
_SCORING_BATCH_SIZE = 1 << 18
_SCORES_SCHEMA = "n_words long, pseudo_log_likelihood double"
# Deltas are serialized in slices spanning this many rows per layer. Only updated rows are stored.
_SLICE_ROWS = 1 << 13
_ROW_INDEX_DTYPE = np.uint16
# Half-precision rounding error is far below SGD noise. The weights stay in single precision.
_DELTA_DTYPE = np.float16
_REPLICA_SCHEMA = (
    "shard int, piece long, examples long, moved array<binary>, steps array<binary>"
)
_AVERAGING_GROUP_SIZE = 16
# Limits the file count, since every input split writes one file per wave.
_MAX_WAVES = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the network.

    Attributes:
        mask_share: Fraction of each document's words masked and trained on per epoch.
        rounds: Number of model averaging rounds per epoch.
        shard_bytes: Approximate bytes of text per replica per round.
        min_count: Words that occur at least this many times get their own weights.
        held_counts: Maximum number of rare-word counts kept in memory. Above this limit the counts
            stay in a table and are joined, which gives the same scores.
    """

    mask_share: float = 1.0
    epochs: int = 1
    rounds: int = 4
    shard_bytes: int = 8 << 20
    batch: int = 1024
    learning_rate: float = 0.15
    seed: int = 0
    min_count: int = 5
    held_counts: int = 100_000


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A network, its `vocabulary` (ids start at 1), and the counts of out-of-vocabulary words.

    There are `rare_words` distinct out-of-vocabulary words, with `rare_total` corpus occurrences.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    network: WindowNetwork
    vocabulary: pa.Array
    rare_words: int
    rare_total: int
    rare_counts: dict[bytes, int] | DataFrame = field(default_factory=dict, repr=False)
    _index: WordIndex | None = field(default=None, repr=False, compare=False)

    def __post_init__(self):
        if self._index is None:
            object.__setattr__(self, "_index", WordIndex(self.vocabulary))

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        shape: Shape = Shape(),
        training: TrainingConfig = TrainingConfig(),
    ) -> "MaskedLanguageModel":
        """Build the vocabulary and train on every `(doc_id, text)` row.

        `shape` is the minimum network size. It grows to fit every word that occurs at least
        `training.min_count` times. The model depends on the rows but not on their partitioning.
        An empty corpus yields a model that assigns equal probability to all words.
        """
        texts = docs.select(
            xxhash64("doc_id", "text").alias("draw"), text_bytes().alias("text")
        )
        partial_counts = texts.select("text").mapInArrow(
            _count_words, "word binary, count long"
        )
        counts = stage(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
        )
        n_distinct, n_words, n_bytes = counts.selectExpr(
            "count(*)",
            "coalesce(sum(count), 0)",
            "coalesce(sum(count * (length(word) + 1)), 1)",
        ).first()
        common, rare = _split_vocabulary(
            counts, training.min_count, shape.vocabulary - 1
        )
        shape = shape.holding(len(common) + 1)

        frequencies = np.zeros(shape.vocabulary)
        frequencies[1 : len(common) + 1] = common["count"]
        frequencies[_RARE_WORD_ID] = n_words - frequencies.sum()
        network = WindowNetwork.from_counts(shape, frequencies, training.seed)
        vocabulary = common["word"].cast(pa.large_binary()).combine_chunks()
        model = cls(
            network,
            vocabulary,
            n_distinct - len(common),
            int(frequencies[_RARE_WORD_ID]),
        )

        n_shards = math.ceil(n_bytes / training.rounds / training.shard_bytes)
        for epoch in range(training.epochs):
            epoch_hash = xxhash64("draw", lit(training.seed), lit(epoch))
            epoch_texts = texts.withColumn("draw", epoch_hash)
            shard = expr(f"int(pmod(draw div {training.rounds}, {n_shards}))")
            epoch_texts = epoch_texts.withColumn("shard", shard)
            for round_id in range(training.rounds):
                round_texts = epoch_texts.filter(
                    pmod("draw", lit(training.rounds)) == round_id
                )
                model._train_round(round_texts, n_shards, training)
        if model.rare_words <= training.held_counts:
            rare = _collect_word_counts(rare)
        return replace(model, rare_counts=rare)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every word of every `text`.

        The probability of the out-of-vocabulary id is split among rare words in proportion to
        their counts. Unseen words get a pseudocount of 0.5, so that gibberish is not scored as
        predictable. A null or empty text has no words, a log-likelihood of 0 and a null perplexity.
        Rows are scored independently, so duplicate rows agree up to rounding error.

        Returns:
            `docs` with `n_words`, `pseudo_log_likelihood` (natural logarithm) and
            `pseudo_perplexity`, replacing any existing columns with those names.
        """
        needs_join = isinstance(self.rare_counts, DataFrame)
        shared = _SharedModel(
            docs.sparkSession, replace(self, rare_counts={}) if needs_join else self
        )
        if needs_join:
            schema = f"{_SCORES_SCHEMA}, rare array<binary>"
            scores = map_texts(
                lambda texts: shared.value._scores_and_rare_words(texts), schema
            )
            scored = _with_scores(
                docs, _scores_by_digest(docs, scores, self.rare_counts)
            )
        else:
            scores = map_texts(
                lambda texts: shared.value.log_likelihoods(texts), _SCORES_SCHEMA
            )
            scored = with_struct_fields(
                docs, scores, "n_words", "pseudo_log_likelihood"
            )
        perplexity = exp(-try_divide("pseudo_log_likelihood", "n_words"))
        return scored.withColumn("pseudo_perplexity", perplexity)

    def log_likelihoods(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and pseudo-log-likelihood."""
        return self._scores_and_rare_words(texts)[:2]

    def _scores_and_rare_words(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's word count, pseudo-log-likelihood and out-of-vocabulary words."""
        words = split_words(texts, ALPHANUMERIC)
        padded, positions = self._padded_ids(words)
        scores = np.zeros(len(positions))
        rare_indices = np.flatnonzero(padded[positions] == _RARE_WORD_ID)
        rare_values = words.values.take(rare_indices).cast(pa.binary())
        scores[rare_indices] = self._log_shares(rare_values.to_numpy(False).tolist())
        for start in range(0, len(positions), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            scores[batch] += self.network.log_probabilities(
                *self._examples(padded, positions[batch])
            )
        rare_words = pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, words.offsets), rare_values
        )
        return words.counts, np.bincount(words.owners, scores, len(texts)), rare_words

    def _log_shares(self, rare_words: list[bytes]) -> np.ndarray:
        """Return the log-probability of each word, given that it is out of vocabulary."""
        counts = self.rare_counts
        if isinstance(counts, DataFrame):
            counts = _collect_word_counts(
                counts.filter(col("word").isin(set(rare_words)))
            )
        frequencies = [counts.get(word, _UNSEEN_PSEUDOCOUNT) for word in rare_words]
        return np.log(frequencies) - math.log(max(_UNSEEN_PSEUDOCOUNT, self.rare_total))

    def _word_ids(self, words: Words) -> np.ndarray:
        return self._index.find(words.values) + 1

    def _padded_ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids with padding around each text, and each word's position in them."""
        shape = self.network.shape
        positions = np.arange(len(words.values)) + shape.reach * (words.owners + 1)
        padded = np.full(
            len(positions) + shape.reach * len(words.offsets),
            shape.vocabulary,
            np.int32,
        )
        padded[positions] = self._word_ids(words)
        return padded, positions

    def _examples(
        self, padded: np.ndarray, mask_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        radius = self.network.shape.reach
        contexts = np.empty((len(mask_positions), 2 * radius), padded.dtype)
        for column, offset in enumerate(np.r_[-radius:0, 1 : radius + 1]):
            contexts[:, column] = padded.take(mask_positions + offset)
        return contexts, padded.take(mask_positions)

    def _train_round(
        self, texts: DataFrame, n_shards: int, training: TrainingConfig
    ) -> None:
        """Train one replica per shard and apply the averaged deltas to the weights in place."""
        with scratch_folder(texts.sparkSession, "training") as scratch_dir:
            mean_deltas = self._train_waves(texts, n_shards, training, scratch_dir)
            if n_shards > _AVERAGING_GROUP_SIZE:
                while (n_shards := math.ceil(n_shards / _AVERAGING_GROUP_SIZE)) > 1:
                    mean_deltas = _average_shard_groups(mean_deltas)
                mean_deltas = stage_at(mean_deltas, f"{scratch_dir}/mean")
            for row in mean_deltas.toLocalIterator():
                deltas = _deserialize_deltas(row.moved, row.steps)
                self.network.move(
                    [(row.piece * _SLICE_ROWS + rows, delta) for rows, delta in deltas]
                )

    def _train_waves(
        self,
        texts: DataFrame,
        n_shards: int,
        training: TrainingConfig,
        scratch_dir: str,
    ) -> DataFrame:
        """Return mean deltas per replica group. Only one wave's replicas are on disk at a time."""
        shared = _SharedModel(texts.sparkSession, self)
        wave_means = []

        def train_replica(shard: pa.Table) -> pa.Table:
            return shared.value._train_copy(shard, training)

        try:
            for wave_id, wave in enumerate(
                _iter_waves(texts, n_shards, f"{scratch_dir}/texts")
            ):
                replicas = wave.applyInArrow(train_replica, _REPLICA_SCHEMA)
                mean_deltas = (
                    _average_shard_groups(replicas) if n_shards > 1 else replicas
                )
                wave_means.append(
                    stage_at(mean_deltas, f"{scratch_dir}/wave-{wave_id}")
                )
        finally:
            shared.destroy()
        return reduce(lambda acc, df: acc.union(df), wave_means)

    def _train_copy(self, shard: pa.Table, training: TrainingConfig) -> pa.Table:
        contexts, targets = self._shuffled_examples(
            shard.sort_by("draw"), training.mask_share
        )
        deltas = self.network.steps(
            contexts, targets, training.learning_rate, training.batch
        )
        # Emit every slice, since one with no updated rows still counts towards the mean.
        max_rows = max(dims[0] for dims in self.network.shape.layers.values())
        return pa.concat_tables(
            _serialize_slice(
                shard, slice_id, len(targets), _slice_deltas(deltas, slice_id)
            )
            for slice_id in range(math.ceil(max_rows / _SLICE_ROWS))
        )

    def _shuffled_examples(
        self, shard: pa.Table, mask_share: float
    ) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(shard["draw"][0].as_py() % 2**64)
        ids, mask_positions = [], []
        for texts in chunked(text.as_py() for text in shard["text"]):
            padded, positions = self._padded_ids(split_words(texts, ALPHANUMERIC))
            mask_positions.append(
                sum(map(len, ids)) + positions[rng.random(len(positions)) < mask_share]
            )
            ids.append(padded)
        ids = np.concatenate(ids)
        mask_positions = np.concatenate(mask_positions)
        rng.shuffle(mask_positions)
        return self._examples(ids, mask_positions)


class _SharedModel:
    """A read-only model shared with Spark tasks.

    If the shared folder is mounted, the workers on each machine memory-map the same weights file.
    Otherwise the weights are broadcast as a plain array, which is pickled without a copy.
    """

    def __init__(self, spark: SparkSession, model: MaskedLanguageModel):
        self._shape = model.network.shape
        self._file = None
        weights = model.network.weights
        folder = Folder(spark, make_unique_path(spark, "network")).uri
        if folder.startswith("file:"):
            self._file = Path(folder.removeprefix("file:"), "weights.npy")
            self._file.parent.mkdir(parents=True)
            np.save(self._file, weights)
            weights = _MappedArray(str(self._file))
        self._weights = spark.sparkContext.broadcast(weights)
        self._rest = share(spark, replace(model, network=None))

    @property
    def value(self) -> MaskedLanguageModel:
        network = WindowNetwork(self._shape, np.asarray(self._weights.value))
        return replace(self._rest.value, network=network)

    def destroy(self) -> None:
        self._weights.destroy()
        self._rest.destroy()
        if self._file:
            self._file.unlink()


@dataclass(frozen=True)
class _MappedArray:
    """A file reference that unpickles as a read-only memory-mapped array."""

    path: str

    def __reduce__(self):
        return np.load, (self.path, "r")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in chunked((text for (text,) in batch_rows(batches, "text")), 8 << 20):
        words, counts = split_words(texts, ALPHANUMERIC).values.value_counts().flatten()
        yield pa.record_batch([words.cast(pa.binary()), counts], ["word", "count"])


def _split_vocabulary(
    counts: DataFrame, min_count: int, capacity: int
) -> tuple[pa.Table, DataFrame]:
    """Split word counts into the vocabulary, most frequent first, and out-of-vocabulary words.

    Every word seen at least `min_count` times is included. Rarer words fill any unused `capacity`.
    """
    is_frequent = col("count") >= min_count
    common = counts.filter(is_frequent)
    rare = counts.filter(~is_frequent)
    if common.count() < capacity:
        common = counts.orderBy(desc("count"), "word").limit(capacity)
        rare = rare.join(common, "word", "anti")
    return (
        common.toArrow().sort_by([("count", "descending"), ("word", "ascending")]),
        rare,
    )


def _collect_word_counts(counts: DataFrame) -> dict[bytes, int]:
    return dict(batch_rows(counts.toArrow().to_batches(), "word", "count"))


def _digest() -> Column:
    return unhex(sha2(text_bytes(), 256))


def _scores_by_digest(docs: DataFrame, scores: Column, counts: DataFrame) -> DataFrame:
    """Correct each text's `scores`, which treat rare words as unseen, using the actual `counts`."""
    texts = docs.select(_digest().alias("digest"), scores.alias("own")).select(
        "digest", "own.*"
    )
    # Scores for duplicate texts differ only by rounding error.
    min_score = F.min("pseudo_log_likelihood").alias("as_unseen")
    texts = texts.groupBy("digest", "n_words", "rare").agg(min_score)
    words = texts.withColumn("word", explode_outer("rare"))
    # Give texts without rare words unique, non-matching join keys to avoid null-key skew.
    words = words.withColumn("word", coalesce("word", concat(lit(b" "), "digest")))
    by_digest = words.join(counts, "word", "left").groupBy(
        "digest", "n_words", "as_unseen"
    )
    # Sum as decimals so that the result does not depend on row order.
    correction = F.sum(
        log(col("count") / _UNSEEN_PSEUDOCOUNT).cast("decimal(18, 15)")
    ).cast("double")
    log_likelihood = col("as_unseen") + coalesce(correction, lit(0.0))
    return by_digest.agg(log_likelihood.alias("pseudo_log_likelihood")).drop(
        "as_unseen"
    )


def _with_scores(docs: DataFrame, digest_scores: DataFrame) -> DataFrame:
    """Join scores onto `docs` by text digest, replacing any columns with the same names."""
    # Make the temporary column names longer than any in `docs` to avoid collisions.
    key_col, scores_col = (
        name + "_" * max(map(len, docs.columns)) for name in ("digest", "scores")
    )
    fields = "n_words", "pseudo_log_likelihood"
    lookup = digest_scores.select(
        col("digest").alias(key_col), struct(*fields).alias(scores_col)
    )
    joined = docs.withColumn(key_col, _digest()).join(lookup, key_col, "left")
    return with_struct_fields(joined, col(scores_col), *fields).drop(
        key_col, scores_col
    )


def _wave_size(n_shards: int, n_cores: int) -> int:
    """Return the number of shards per wave, at least two per core.

    The size is rounded up to whole averaging groups so that it does not affect the averages.
    """
    return _AVERAGING_GROUP_SIZE * math.ceil(
        max(2 * n_cores, n_shards / _MAX_WAVES) / _AVERAGING_GROUP_SIZE
    )


def _iter_waves(texts: DataFrame, n_shards: int, path: str) -> Iterator[GroupedData]:
    """Yield each wave's texts by shard, staging multiple waves at `path` to scan the input once."""
    spark = texts.sparkSession
    wave_size = _wave_size(n_shards, spark.sparkContext.defaultParallelism)
    if n_shards <= wave_size:
        yield in_turn(texts, "shard", n_shards)
        return
    texts = texts.withColumn("wave", expr(f"shard div {wave_size}"))
    texts.write.parquet(path, partitionBy="wave", compression="zstd")
    staged = spark.read.schema(texts.schema).parquet(path)
    for wave_id in range(math.ceil(n_shards / wave_size)):
        wave_texts = staged.filter(col("wave") == wave_id).drop("wave")
        yield in_turn(wave_texts, "shard", wave_size)


def _average_shard_groups(copies: DataFrame) -> DataFrame:
    """Average each group of consecutive shards, using the group index as the new `shard`."""
    groups = copies.withColumn("shard", expr(f"int(shard div {_AVERAGING_GROUP_SIZE})"))
    return groups.groupBy("shard", "piece").applyInArrow(
        _average_replicas, _REPLICA_SCHEMA
    )


def _average_replicas(copies: pa.Table) -> pa.Table:
    """Average one slice of deltas across replicas, weighted by each replica's example count."""
    serialized = sorted(batch_rows(copies.to_batches(), "examples", "moved", "steps"))
    example_counts = [n_examples for n_examples, _, _ in serialized]
    mean_deltas = []
    for layer in zip(
        *(_deserialize_deltas(indices, deltas) for _, indices, deltas in serialized)
    ):
        is_updated = np.bincount(np.concatenate([rows for rows, _ in layer])) > 0
        width = max(len(delta) // max(1, len(rows)) for rows, delta in layer)
        positions = np.cumsum(is_updated) - 1
        total = np.zeros((np.count_nonzero(is_updated), width))
        for n_examples, (rows, delta) in zip(example_counts, layer):
            total[positions[rows]] += (
                delta.reshape(len(rows), width).astype(np.float64) * n_examples
            )
        mean_deltas.append(
            (np.flatnonzero(is_updated), total / max(1, sum(example_counts)))
        )
    return _serialize_slice(
        copies, copies["piece"][0].as_py(), sum(example_counts), mean_deltas
    )


def _slice_deltas(steps: WeightDeltas, piece: int) -> WeightDeltas:
    """Return the deltas in one slice, with row indices relative to the start of the slice."""
    start = piece * _SLICE_ROWS
    spans = (
        slice(*np.searchsorted(rows, [start, start + _SLICE_ROWS])) for rows, _ in steps
    )
    return [
        (rows[span] - start, delta[span]) for (rows, delta), span in zip(steps, spans)
    ]


def _serialize_slice(
    group: pa.Table, piece: int, examples: int, steps: WeightDeltas
) -> pa.Table:
    return pa.table(
        {
            "shard": group["shard"][:1],
            "piece": [piece],
            "examples": [examples],
            "moved": [[rows.astype(_ROW_INDEX_DTYPE).tobytes() for rows, _ in steps]],
            "steps": [[_compress_delta(delta) for _, delta in steps]],
        }
    )


def _deserialize_deltas(moved: list[bytes], steps: list[bytes]) -> WeightDeltas:
    return [
        (
            np.frombuffer(rows, _ROW_INDEX_DTYPE).astype(np.int64),
            _decompress_delta(delta),
        )
        for rows, delta in zip(moved, steps)
    ]


def _compress_delta(delta: np.ndarray) -> bytes:
    """Compress the high bytes (signs and exponents) and append the noisy low bytes uncompressed."""
    bits = delta.astype(_DELTA_DTYPE).view(np.uint16).ravel()
    return (
        zstandard.compress((bits >> 8).astype(np.uint8), 1)
        + bits.astype(np.uint8).tobytes()
    )


def _decompress_delta(payload: bytes) -> np.ndarray:
    high = np.frombuffer(zstandard.decompress(payload), np.uint8)
    low = np.frombuffer(payload, np.uint8)[len(payload) - len(high) :]
    return (high.astype(np.uint16) << 8 | low).view(_DELTA_DTYPE)
