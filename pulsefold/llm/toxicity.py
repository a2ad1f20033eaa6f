"""Score toxicity by comparing how well text compresses with toxic and non-toxic dictionaries.

Toxic documents are mostly non-toxic text, so training and scoring use small windows, each a single
word between fixed delimiters. One zstandard dictionary is trained on windows that distinguish
toxic documents, and another on non-toxic windows. Each window is compressed with both. Thresholds
calibrated on the labelled documents map the two lengths to a positive or negative weight of
evidence, and the passage with the highest total evidence determines the document's score.
"""

import pickle
from collections import Counter
from collections.abc import Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, length, xxhash64

from pulsefold.llm.sharing import share
from pulsefold.llm.shingles import shingle_sets
from pulsefold.llm.texts import chunked, map_texts, text_bytes
from pulsefold.llm.words import ALPHANUMERIC, WordCache, split_words
from pulsefold.storage import materialize

# The lowest level that uses optimal parsing. Compressed lengths are too noisy at lower levels.
_COMPRESSION_LEVEL = 13
_DICTIONARY_BYTES = 1 << 16
_DICTIONARY_WINDOWS = 3000
# Without compressible padding, zstandard would store such short windows uncompressed.
_TAIL = bytes(32)
_STEM_BYTES = 5
# Minimum toxic/non-toxic frequency ratio and log-likelihood ratio of a discriminative word or stem.
_MIN_RATIO, _MIN_SIGNIFICANCE = 10, 9
# Sum evidence in integer thousandths so a score does not depend on the other texts in its batch.
_MILLI = 1000


class _Tier(NamedTuple):
    """Evidence for windows that meet a maximum size and minimum saving with the toxic dictionary."""

    most_bytes: float
    least_saving: float
    evidence: float


class ToxicityClassifier:
    """Classifier using two dictionaries, compressed-length thresholds and logistic calibration."""

    def __init__(
        self,
        dictionaries: Sequence[bytes],
        tiers: Sequence[tuple],
        intercept: float,
        slope: float,
    ):
        self._dictionaries = dictionaries
        self._tiers = [_Tier(*tier) for tier in tiers]
        self._intercept, self._slope = intercept, slope
        self._compressors = None
        self._cache = WordCache()

    def __reduce__(self):
        return ToxicityClassifier, self.parameters

    @property
    def parameters(self) -> tuple:
        """The constructor arguments as plain, serializable values."""
        return (
            self._dictionaries,
            list(map(tuple, self._tiers)),
            self._intercept,
            self._slope,
        )

    @classmethod
    def train(
        cls, texts: Sequence[bytes], labels: Sequence[int]
    ) -> "ToxicityClassifier":
        """Train on texts with 0/1 labels. If a class is missing, scores are near the base rate."""
        unique_indices = _deduplicate_similar_texts(texts)
        texts, labels = [texts[i] for i in unique_indices], np.array(
            [labels[i] for i in unique_indices], float
        )
        nontoxic_counts = Counter()
        toxic_counts = Counter()
        for text, label in zip(texts, labels):
            (toxic_counts if label else nontoxic_counts).update(
                dict.fromkeys(_words(text)).keys()
            )
        toxic_words = _find_discriminative_words(toxic_counts, nontoxic_counts)
        nontoxic_words = [
            w
            for w, _ in nontoxic_counts.most_common(_DICTIONARY_WINDOWS)
            if w not in toxic_words
        ]
        model = cls(
            [_train_dictionary(list(toxic_words)), _train_dictionary(nontoxic_words)],
            [],
            0.0,
            0.0,
        )

        words = list(nontoxic_counts | toxic_counts)
        lengths = model.compressed_lengths(words)
        counts = np.array(
            [
                [nontoxic_counts[word] for word in words],
                [toxic_counts[word] for word in words],
            ]
        )
        model._tiers = _calibrate_tiers(lengths, *counts)
        model._cache.lookup(words, lambda _: model._evidence(lengths))
        evidence_chunks = [model.passage_evidence(chunk) for chunk in chunked(texts)]
        model._intercept, model._slope = _fit_logistic(
            np.concatenate([[], *evidence_chunks]), labels
        )
        return model

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_docs: int = 3000,
        max_bytes: int = 6 << 20,
    ) -> "ToxicityClassifier":
        """Train on a sample of `docs`, joined on `doc_id` to the 0/1 `toxic` column of `labels`.

        Null labels and ids are dropped, and an id with conflicting labels is treated as toxic.

        Args:
            max_docs: Maximum number of documents per class, sampled by hash.
            max_bytes: Maximum bytes of sampled text per class. Documents are never truncated.
        """
        valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
        valid_labels = valid_labels.groupBy("doc_id").agg(
            expr("max(int(toxic)) AS toxic")
        )
        nontoxic_df, toxic_df = (
            valid_labels.filter(col("toxic") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(max_docs)
            for label in (0, 1)
        )
        texts_df = docs.select("doc_id", text_bytes().alias("text"))
        sampled_df = texts_df.join(broadcast(nontoxic_df.union(toxic_df)), "doc_id")
        sampled_df = materialize(
            sampled_df.groupBy(xxhash64("doc_id").alias("draw"), "toxic").agg(
                F.min("text").alias("text")
            )
        )

        selected_hashes = []
        remaining_bytes = [max_bytes, max_bytes]
        for id_hash, label, size in sorted(
            sampled_df.select("draw", "toxic", length("text")).collect()
        ):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected_hashes.append(f"{id_hash}L")

        def train(sample: pa.Table) -> pa.Table:
            sample = sample.sort_by("draw")
            model = cls.train(sample["text"].to_pylist(), sample["toxic"].to_pylist())
            return pa.table({"parameters": [pickle.dumps(model.parameters)]})

        training_df = sampled_df.filter(
            f"draw IN ({', '.join(selected_hashes) or 'NULL'})"
        )
        model_rows = (
            training_df.groupBy().applyInArrow(train, "parameters binary").collect()
        )
        return (
            cls(*pickle.loads(model_rows[0].parameters))
            if model_rows
            else cls.train([], [])
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a `score` column with the toxicity of the full `text`, from 0 to 1.

        The score depends only on the text, so duplicate rows get the same score. Null or empty
        text has no evidence and gets the lowest score.
        """
        broadcast_model = share(docs.sparkSession, self)
        prediction = map_texts(
            lambda texts: [broadcast_model.value.probabilities(texts)], "score double"
        )
        return docs.withColumn("score", prediction["score"])

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(self._intercept + self._slope * self.passage_evidence(texts))

    def passage_evidence(self, texts: list[bytes]) -> np.ndarray:
        """Return the square root of the maximum subarray sum of window evidence for each text."""
        words = split_words(texts, ALPHANUMERIC)
        unique_words, indices = words.distinct()
        word_evidence = self._cache.lookup(
            unique_words,
            lambda uncached: self._evidence(self.compressed_lengths(uncached)),
        )
        prefix_sums = np.concatenate(
            [[0], np.array(word_evidence, np.int64)[indices].cumsum()]
        )
        sums_per_text = (
            prefix_sums[start : end + 1]
            for start, end in zip(words.offsets, words.offsets[1:])
        )
        return np.sqrt(
            [
                (sums - np.minimum.accumulate(sums)).max() / _MILLI
                for sums in sums_per_text
            ]
        )

    def compressed_lengths(self, words: list[bytes]) -> np.ndarray:
        """Return each window's size with the toxic dictionary and bytes saved vs. the non-toxic one."""
        self._compressors = self._compressors or [
            _compressor(d) for d in self._dictionaries
        ]
        windows = [_window(word) + _TAIL for word in words]
        toxic_lengths, nontoxic_lengths = (
            np.fromiter(
                map(len, map(compressor.compress, windows)), np.int64, len(windows)
            )
            for compressor in self._compressors
        )
        return np.column_stack([toxic_lengths, nontoxic_lengths - toxic_lengths])

    def _evidence(self, lengths: np.ndarray) -> list[int]:
        size, saving = lengths.T
        tier_masks = [
            (size <= tier.most_bytes) & (saving >= tier.least_saving)
            for tier in self._tiers
        ]
        return np.select(
            tier_masks, [round(_MILLI * tier.evidence) for tier in self._tiers]
        ).tolist()


def _words(text: bytes) -> list[bytes]:
    return text.translate(ALPHANUMERIC).split()


def _window(word: bytes) -> bytes:
    # With delimiters, a whole word compresses to one match, while a partial word needs two.
    return b"<<< " + word + b" >>>"


def _deduplicate_similar_texts(texts: Sequence[bytes]) -> list[int]:
    """Return text indices, skipping later near-duplicates, whose words would all look discriminative."""
    seen, unique_indices = set(), []
    for index, shingles in enumerate(shingle_sets(texts, 5)):
        signature = set(shingles[:8].tolist())
        if 2 * len(signature & seen) <= len(signature):
            unique_indices.append(index)
        seen |= signature
    return unique_indices


def _find_discriminative_words(
    toxic_counts: Counter, nontoxic_counts: Counter
) -> dict[bytes, None]:
    """Return words that are overrepresented in toxic documents, individually or by stem."""
    toxic_stems, nontoxic_stems = Counter(), Counter()
    for words, stems in (
        (toxic_counts, toxic_stems),
        (nontoxic_counts, nontoxic_stems),
    ):
        for word, count in words.items():
            stems[word[:_STEM_BYTES]] += count
    words, stems = _overrepresented(toxic_counts, nontoxic_counts), _overrepresented(
        toxic_stems, nontoxic_stems
    )
    discriminative_words = [
        word
        for word, count in toxic_counts.most_common()
        if word in words
        or (word[:_STEM_BYTES] in stems and count >= nontoxic_counts[word])
    ]
    return dict.fromkeys(discriminative_words[:_DICTIONARY_WINDOWS])


def _overrepresented(toxic_counts: Counter, nontoxic_counts: Counter) -> set[bytes]:
    if not toxic_counts or not nontoxic_counts:
        return set()
    positives = np.array(list(toxic_counts.values()))
    negatives = np.array([nontoxic_counts[key] for key in toxic_counts])
    return set(
        compress(
            toxic_counts,
            _log_likelihood_ratio(
                positives, negatives, toxic_counts.total() / nontoxic_counts.total()
            ),
        )
    )


def _log_likelihood_ratio(
    positives: np.ndarray, negatives: np.ndarray, prior_odds: float
) -> np.ndarray:
    """Return the log-likelihood ratio of counts vs. the prior odds, or 0 below either threshold."""
    observed_rate = (positives + 1e-9) / (positives + negatives + 2e-9)
    prior_rate = prior_odds / (1 + prior_odds)
    llr = positives * np.log(observed_rate / prior_rate) + negatives * np.log(
        (1 - observed_rate + 1e-12) / (1 - prior_rate)
    )
    return llr * (
        (positives >= _MIN_RATIO * prior_odds * negatives) & (llr >= _MIN_SIGNIFICANCE)
    )


def _train_dictionary(words: list[bytes]) -> bytes:
    windows = [_window(word) for word in words]
    try:
        # Repeat the samples because the trainer only keeps content that occurs more than once.
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES,
            windows * 3,
            k=2048,
            d=6,
            f=18,
            split_point=1.0,
            level=_COMPRESSION_LEVEL,
        )
    except zstandard.ZstdError:
        # Too few windows to train on, so use them all as a raw content dictionary.
        return b"".join([*windows, _window(b"")])
    return dictionary.as_bytes()


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=64,
        dict_size=len(content),
        write_content_size=0,
        write_dict_id=0,
    )
    dictionary = zstandard.ZstdCompressionDict(content)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _calibrate_tiers(
    lengths: np.ndarray, nontoxic_counts: np.ndarray, toxic_counts: np.ndarray
) -> list[_Tier]:
    """Greedily group the most discriminative windows into tiers using the tightest thresholds.

    Once no significant tier remains, all other windows fall into a default tier. Finer tiers would
    overfit the languages or topics of the toxic examples, and the bias would add up in long texts.
    """
    if not nontoxic_counts.any() or not toxic_counts.any():
        return [_Tier(np.inf, -np.inf, 0.0)]
    prior_odds = toxic_counts.sum() / nontoxic_counts.sum()
    tiers = []
    (sizes, row), (negated_savings, column) = (
        np.unique(v, return_inverse=True) for v in (lengths * [1, -1]).T
    )
    remaining_counts = np.zeros((2, len(sizes), len(negated_savings)))
    np.add.at(
        remaining_counts, (slice(None), row, column), [toxic_counts, nontoxic_counts]
    )

    def compute_evidence(positives: float, negatives: float) -> float:
        return float(np.log((positives + prior_odds) / (negatives + 1) / prior_odds))

    while True:
        cumulative_counts = remaining_counts.cumsum(axis=1).cumsum(axis=2)
        significance = _log_likelihood_ratio(*cumulative_counts, prior_odds)
        # Use a higher threshold than for a single word, since one document can fill a tier.
        if significance.max() < 2 * _MIN_SIGNIFICANCE:
            return [
                *tiers,
                _Tier(np.inf, -np.inf, compute_evidence(*cumulative_counts[:, -1, -1])),
            ]
        # Only raise the size limit for a significant gain, or it would match words that are just rare.
        i = (significance.max(axis=1) > significance.max() - _MIN_SIGNIFICANCE).argmax()
        j = significance[i].argmax()
        tiers.append(
            _Tier(
                sizes[i],
                -negated_savings[j],
                compute_evidence(*cumulative_counts[:, i, j]),
            )
        )
        remaining_counts[:, : i + 1, : j + 1] = 0


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method, with an L2 penalty for separable classes."""
    design = np.column_stack([np.ones(len(evidence)), evidence])
    ridge, weights = 0.02 * np.eye(2), np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + ridge
        weights += np.linalg.solve(
            hessian, design.T @ (labels - probs) - ridge @ weights
        )
    return weights[0], max(0.0, weights[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
