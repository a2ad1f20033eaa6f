"""Tests for the masked context-window network and pseudo-likelihood document scoring."""

import math
import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from pulsefold.llm import pseudo_likelihood, staging
from pulsefold.llm.pseudo_likelihood import (
    MaskedLanguageModel,
    TrainingConfig,
    _SharedModel,
)
from pulsefold.llm.window_network import Shape, WindowNetwork
from pulsefold.llm.words import WordIndex
from pulsefold.storage import Folder, get_shared_folder
from tests.llm.corpora import (
    VOCABULARY,
    documents,
    get_physical_plan,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SHAPE = Shape(reach=2, embedding=8, hidden=16, classes=4, class_size=8)
TRAINING = TrainingConfig(
    mask_share=1.0, rounds=2, shard_bytes=8000, batch=32, learning_rate=0.3
)


def generate_sentence(rng: random.Random, num_words: int = 60) -> str:
    """Generate a random walk over a cycle of 30 words, advancing one or two words per step."""
    index, walk = rng.randrange(30), []
    for _ in range(num_words):
        walk.append(VOCABULARY[index := (index + rng.choice((1, 2))) % 30])
    return " ".join(walk)


def make_random_network(seed: int) -> WindowNetwork:
    num_weights = len(WindowNetwork(SHAPE).weights)
    return WindowNetwork(SHAPE, np.random.default_rng(seed).normal(0, 0.5, num_weights))


def make_untrained_model(num_words: int) -> MaskedLanguageModel:
    shape = SHAPE.holding(num_words + 1)
    network = WindowNetwork.from_counts(shape, np.ones(shape.vocabulary), 0)
    vocabulary = pa.array([f"w{n}" for n in range(num_words)], pa.large_binary())
    return MaskedLanguageModel(network, vocabulary, 0, 0)


def make_single_text_shards(spark, shard_ids):
    rows = [(n, f"w{n} w{n + 1} w{200 * n} w3".encode(), n) for n in shard_ids]
    return spark.createDataFrame(rows, "draw long, text binary, shard int")


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    rows = [(n, f"{generate_sentence(rng)} rare{n}") for n in range(900)]
    rows += [(None, rows[0][1]), rows[1], (-1, None), (-2, "")]
    return with_conflicting_columns(documents(spark, rows), "draw", "shard", "count")


@pytest.fixture(scope="module")
def model(corpus):
    return MaskedLanguageModel.fit(corpus, SHAPE, TRAINING)


def test_probabilities_sum_to_one():
    contexts = np.tile([3, 32, 0, 17], (SHAPE.vocabulary, 1))
    log_probs = make_random_network(0).log_probabilities(
        contexts, np.arange(SHAPE.vocabulary)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = make_random_network(1)
    contexts = rng.integers(0, 33, (50, 4))
    targets = rng.integers(0, 32, 50)
    for direction in rng.normal(size=(5, len(network.weights))):
        forward, backward = (
            WindowNetwork(SHAPE, network.weights + step * direction).log_probabilities(
                contexts, targets
            )
            for step in (1e-6, -1e-6)
        )
        derivative = network.gradient(contexts, targets) @ direction
        assert derivative == pytest.approx((backward - forward).sum() / 2e-6, rel=1e-3)


def test_fit_counts_all_corpus_words(model):
    assert {word.encode() for word in VOCABULARY[:30]} < set(
        model.vocabulary.to_pylist()
    )
    assert len(model.vocabulary) + model.rare_words == 930


def test_held_out_text_has_lower_perplexity_than_shuffled_text_and_gibberish(
    spark, model
):
    rng = random.Random(5)
    texts = [generate_sentence(rng) for _ in range(30)]
    shuffled = [" ".join(rng.sample(text.split(), 60)) for text in texts]
    docs_df = documents(spark, enumerate([*texts, *shuffled, "qq zz xx yy"]))
    scores = [
        row.pseudo_perplexity
        for row in model.score(docs_df).orderBy("doc_id").collect()
    ]
    assert max(scores[:30]) < 6 and min(scores[30:60]) > 30 and scores[60] > 500


def test_log_likelihood_sums_word_log_probabilities_given_bidirectional_context(model):
    words = [*VOCABULARY[:4], "unheard", VOCABULARY[6]]
    vocab = model.vocabulary.to_pylist()
    ids = [
        32,
        32,
        *(vocab.index(w.encode()) + 1 if w.encode() in vocab else 0 for w in words),
        32,
        32,
    ]
    contexts = np.array([ids[i - 2 : i] + ids[i + 1 : i + 3] for i in range(2, 8)])
    expected = model.network.log_probabilities(contexts, np.array(ids[2:8])).sum()
    _, actual = model.log_likelihoods([b"before", " ".join(words).encode(), b"after"])
    assert actual[1] == pytest.approx(
        expected + math.log(0.5 / model.rare_total), rel=1e-5
    )


def test_training_does_not_depend_on_partitioning(corpus, model):
    refitted_model = MaskedLanguageModel.fit(corpus.repartition(5), SHAPE, TRAINING)
    assert np.array_equal(refitted_model.network.weights, model.network.weights)


def test_scores_edge_case_rows_without_shuffle(spark, model):
    long_text = generate_sentence(random.Random(6), 500_000)
    rows = [(1, None), (2, ""), (3, long_text), (None, "Baba"), (None, "Baba")]
    scored_df = model.score(
        with_conflicting_columns(documents(spark, rows), "n_words", "pseudo_perplexity")
    )
    actual = collect_sorted_tuples(
        scored_df, "doc_id", "n_words", "pseudo_log_likelihood", "pseudo_perplexity"
    )
    assert actual[:2] == [(1, 0, 0, None), (2, 0, 0, None)]
    assert actual[2][1] == 500_000 and actual[2][3] < 6
    assert actual[3][1:] == pytest.approx(actual[4][1:])
    assert "Exchange" not in get_physical_plan(scored_df)


def test_fit_expands_vocabulary_and_learns_all_frequent_words(corpus):
    expanded_model = MaskedLanguageModel.fit(
        corpus, replace(SHAPE, classes=2, class_size=3), TRAINING
    )
    assert set(expanded_model.vocabulary.to_pylist()) == {
        word.encode() for word in VOCABULARY[:30]
    }
    n_words, scores = expanded_model.log_likelihoods(
        [generate_sentence(random.Random(7), 1000).encode()]
    )
    assert math.exp(-scores[0] / n_words[0]) < 6


def test_expanded_network_has_correct_initialization_normalization_and_gradient():
    shape = SHAPE.holding(301)
    rng = np.random.default_rng(2)
    ids = np.arange(shape.vocabulary)
    counts = rng.integers(100, 900, shape.vocabulary)
    fixed_contexts = np.tile([3, 302, 0, 170], (len(ids), 1))
    initial_network = WindowNetwork.from_counts(shape, counts, 0)
    assert np.exp(
        initial_network.log_probabilities(fixed_contexts, ids)
    ) == pytest.approx(counts / counts.sum(), 1e-3)

    weights, direction = rng.normal(0, 0.5, (2, len(initial_network.weights)))
    network = WindowNetwork(shape, weights)
    contexts = rng.integers(0, 303, (len(ids), 4))
    assert np.exp(
        network.log_probabilities(fixed_contexts, ids)
    ).sum() == pytest.approx(1)
    forward, backward = (
        WindowNetwork(shape, weights + step * direction).log_probabilities(
            contexts, ids
        )
        for step in (1e-6, -1e-6)
    )
    derivative = network.gradient(contexts, ids) @ direction
    assert derivative == pytest.approx((backward - forward).sum() / 2e-6, rel=1e-3)


def test_rare_words_are_scored_by_frequency(model):
    _, (seen_twice, seen_once, unseen) = model.log_likelihoods(
        [b"rare1", b"rare2", b"unheard"]
    )
    assert np.exp([seen_twice - seen_once, seen_once - unseen]) == pytest.approx(
        [2, 2], rel=1e-4
    )
    all_words = [*VOCABULARY[:30], *(f"rare{n}" for n in range(900))]
    _, scores = model.log_likelihoods([word.encode() for word in all_words])
    assert np.exp(scores).sum() == pytest.approx(1, rel=1e-4)


def test_joined_and_in_memory_counts_give_same_scores(spark, corpus, model):
    join_model = MaskedLanguageModel.fit(
        corpus, SHAPE, replace(TRAINING, held_counts=0)
    )
    texts = [
        None,
        "",
        "baba",
        "unheard",
        *["rare1 baba Rare1 rare2 unheard"] * 2,
        "rare0 rare3",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "digest", "gain", "word", "_0"
    )
    docs_df = docs_df.union(docs_df)
    assert join_model.score(docs_df).columns == model.score(docs_df).columns
    for actual, expected in zip(
        collect_sorted_tuples(join_model.score(docs_df)),
        collect_sorted_tuples(model.score(docs_df)),
        strict=True,
    ):
        assert actual == tuple(
            pytest.approx(v, 1e-5) if isinstance(v, float) else v for v in expected
        )
    query_texts = [b"rare1 baba unheard"]
    assert join_model.log_likelihoods(query_texts)[1] == pytest.approx(
        model.log_likelihoods(query_texts)[1]
    )


def test_training_uses_every_word_by_default(model):
    texts = [generate_sentence(random.Random(n), 50).encode() for n in range(20)]
    shard = pa.table({"draw": range(20), "text": texts, "shard": [0] * 20})
    assert model._train_copy(shard, TrainingConfig())["examples"].to_pylist() == [
        20 * 50
    ]


def test_empty_corpus_gives_uniform_distribution(corpus):
    _, scores = MaskedLanguageModel.fit(corpus.limit(0), SHAPE).log_likelihoods(
        [b"any words"]
    )
    assert scores[0] == pytest.approx(-2 * math.log(SHAPE.vocabulary))


def test_small_shard_has_low_peak_memory_with_large_vocabulary():
    large_model = make_untrained_model(300_000)
    shard = pa.table({"draw": [0], "text": [b"w1 w70000 w299999 w5"], "shard": [0]})
    tracemalloc.start()
    try:
        large_model._train_copy(shard, TRAINING)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < large_model.network.weights.nbytes / 4


def test_tasks_memory_map_weights(spark, model):
    shared_model = _SharedModel(spark, model)
    rdd = spark.sparkContext.parallelize([0], 1)
    assert rdd.map(
        lambda _: isinstance(shared_model.value.network.weights.base, np.memmap)
    ).first()


@pytest.mark.parametrize("shape", [SHAPE, Shape(1, 3, 5, classes=11, class_size=3)])
def test_replica_updates_match_reference_adagrad(shape):
    shape = shape.holding(901)
    rng = np.random.default_rng(3)
    contexts = rng.integers(0, 901, (200, 2 * shape.reach))
    targets = rng.integers(0, 901, 200)
    expected = rng.normal(0, 0.5, len(WindowNetwork(shape).weights))
    network = WindowNetwork(shape, expected.copy())
    squared_gradient_sum = np.ones_like(expected)
    network.move(network.steps(contexts, targets, 0.3, 50))
    for batch in zip(np.split(contexts, 4), np.split(targets, 4)):
        gradient = WindowNetwork(shape, expected).gradient(*batch)
        squared_gradient_sum += gradient**2
        expected -= 0.3 * gradient / np.sqrt(squared_gradient_sum)
    assert network.weights == pytest.approx(expected, abs=1e-6)


def test_training_round_applies_weighted_mean_of_replica_deltas(spark):
    large_model = make_untrained_model(20_000)
    shards = [[1, 9000, 19_999, 4], [1, 2, 3], []]
    texts = [" ".join(f"w{n}" for n in shard).encode() for shard in shards]
    shape = large_model.network.shape
    expected = WindowNetwork(shape, large_model.network.weights.copy())
    for shard in shards[:2]:
        padded_ids = np.pad(np.add(shard, 1), 2, constant_values=shape.vocabulary)
        deltas = large_model.network.steps(
            *large_model._examples(padded_ids, np.arange(len(shard)) + 2), 0.3, 32
        )
        expected.move([(indices, delta * len(shard) / 7) for indices, delta in deltas])
    rows = [(n, text, n) for n, text in enumerate(texts)]
    sharded_df = spark.createDataFrame(rows, "draw long, text binary, shard int")
    large_model._train_round(sharded_df, 3, TRAINING)
    assert np.abs(large_model.network.weights - expected.weights).max() < 1e-3


def test_word_index_finds_only_exact_matches():
    vocab = [b"w%d" % n for n in range(40_000)] + [b"\xff" * 5000]
    query_words = [*reversed(vocab), b"w7", b"w", b"7w", b"\xff" * 4999]
    indices = WordIndex(pa.array(vocab, pa.large_binary())).find(
        pa.array(query_words, pa.large_binary())
    )
    assert indices.tolist() == [*reversed(range(len(vocab))), 7, -1, -1, -1]


def test_large_round_stages_one_wave_of_replicas_at_a_time_with_same_result(
    spark, monkeypatch
):
    sc = spark.sparkContext
    original_store = staging.store
    staged_counts = []
    rows_trained = sc.accumulator(0)
    rows_read = sc.accumulator(0)

    def with_row_counter(df, accumulator):
        def count_rows(batches):
            for batch in batches:
                accumulator.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    def spy_in_turn(df, *args):
        return staging.in_turn(with_row_counter(df, rows_trained), *args)

    def spy_store(df, path):
        count_before = rows_trained.value
        stored = original_store(df, path)
        staged_counts.append(rows_trained.value - count_before)
        return stored

    # The third of the four waves (shards 32-47) is empty.
    sharded_df = make_single_text_shards(spark, [*range(32), 48, 49])
    single_wave_model = make_untrained_model(10_000)
    multi_wave_model = make_untrained_model(10_000)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 64)
    single_wave_model._train_round(sharded_df, 50, TRAINING)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    monkeypatch.setattr(staging, "store", spy_store)
    monkeypatch.setattr(pseudo_likelihood, "in_turn", spy_in_turn)
    multi_wave_model._train_round(with_row_counter(sharded_df, rows_read), 50, TRAINING)
    assert (max(staged_counts), rows_trained.value, rows_read.value) == (16, 34, 34)
    assert np.array_equal(
        multi_wave_model.network.weights, single_wave_model.network.weights
    )


@pytest.mark.parametrize("shards", [16, 17, 257])
def test_deltas_reduce_to_single_mean_for_any_shard_count(spark, shards):
    multi_shard_model = make_untrained_model(100)
    single_shard_model = make_untrained_model(100)
    rows = [(0, b"w1 w2 w70 w3", shard) for shard in (0, shards - 1)]
    sharded_df = spark.createDataFrame(rows, "draw long, text binary, shard int")
    multi_shard_model._train_round(sharded_df, shards, TRAINING)
    single_shard_model._train_round(sharded_df.filter("shard = 0"), 1, TRAINING)
    assert np.array_equal(
        multi_shard_model.network.weights, single_shard_model.network.weights
    )


def test_training_round_cleans_up_files_even_on_failure(spark):
    shared_folder = Folder(spark, get_shared_folder(spark))
    sharded_df = make_single_text_shards(spark, range(2))
    initial_entries = set(shared_folder.entries())
    make_untrained_model(100)._train_round(sharded_df, 2, TRAINING)
    with pytest.raises(Exception, match="must not be zero"):
        make_untrained_model(100)._train_round(
            sharded_df, 2, replace(TRAINING, batch=0)
        )
    assert initial_entries <= set(shared_folder.entries())
    assert not any(
        shared_folder.entries(name)
        for name in set(shared_folder.entries()) - initial_entries
    )


def test_serialized_deltas_are_compressed_losslessly():
    deltas = np.random.default_rng(4).normal(0, 0.02, (2000, 33)).astype(np.float16)
    layers = [(np.arange(2000), deltas), (np.arange(0), deltas[:0])]
    (row,) = pseudo_likelihood._serialize_slice(
        pa.table({"shard": [0]}), 0, 1, layers
    ).to_pylist()
    assert len(row["steps"][0]) < 0.9 * deltas.nbytes
    actual = pseudo_likelihood._deserialize_deltas(row["moved"], row["steps"])
    assert [delta.tobytes() for _, delta in actual] == [deltas.tobytes(), b""]


def test_log_probabilities_do_not_depend_on_batch_size():
    shape = SHAPE.holding(901)
    rng = np.random.default_rng(5)
    network = WindowNetwork(
        shape, rng.normal(0, 0.5, len(WindowNetwork(shape).weights))
    )
    contexts = rng.integers(0, 901, (70_000, 4))
    targets = rng.integers(0, 901, 70_000)
    batch_scores = map(
        network.log_probabilities, np.split(contexts, 70), np.split(targets, 70)
    )
    assert np.allclose(
        network.log_probabilities(contexts, targets), np.concatenate(list(batch_scores))
    )


def test_scoring_with_joined_counts_uses_single_python_udf_pass(spark, model):
    counts_df = spark.createDataFrame(
        list(model.rare_counts.items()), "word binary, count long"
    )
    texts = [
        None,
        "",
        VOCABULARY[0],
        "unheard",
        "rare1 rare2 rare1",
        "rare1 rare2 rare1",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "n_words", "rare", "scores", "own"
    )
    joined_df = replace(model, rare_counts=counts_df).score(docs_df)
    expected_df = model.score(docs_df)
    assert get_physical_plan(joined_df).count("ArrowEvalPython") == 1
    assert joined_df.schema == expected_df.schema
    for actual, expected in zip(
        collect_sorted_tuples(joined_df),
        collect_sorted_tuples(expected_df),
        strict=True,
    ):
        assert actual == tuple(
            pytest.approx(v) if isinstance(v, float) else v for v in expected
        )
