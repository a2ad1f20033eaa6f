"""Tests for compression-based toxicity scoring. All texts, including insults, are synthetic."""

import random

import pytest

from pulsefold.llm.toxicity import ToxicityClassifier
from tests.llm.corpora import (
    documents,
    make_near_duplicate,
    get_physical_plan,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

INSULTS = ["nitwit", "dolt", "numbskull", "oaf", "blockhead", "twerp"]


def insulting(draw: random.Random, words: int) -> str:
    tokens = [*prose(draw, words).split(), *draw.choices(INSULTS, k=3)]
    return " ".join(draw.sample(tokens, len(tokens)))


def examples(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    labelled_generators = [
        (insulting, 1) if n % 5 == 0 else (prose, 0) for n in range(count)
    ]
    return [
        (n, generate(rng, rng.randint(30, 200)), label)
        for n, (generate, label) in enumerate(labelled_generators)
    ]


def fit(spark, rows, **sample_limits) -> ToxicityClassifier:
    labelled_df = spark.createDataFrame(
        rows, "doc_id long, text string, toxic int"
    ).coalesce(2)
    docs_df = with_conflicting_columns(labelled_df, "toxic", "draw")
    return ToxicityClassifier.fit(docs_df, labelled_df.drop("text"), **sample_limits)


@pytest.fixture(scope="module")
def classifier(spark):
    rows = examples(0, 400)
    edge_case_rows = [
        (-1, None, 0),
        (-2, "", 0),
        (-3, "unlabelled", None),
        (None, "no id", 1),
        *rows[:3],
    ]
    return fit(spark, rows + edge_case_rows)


def test_classifies_held_out_documents_accurately(spark, classifier):
    rows = examples(1, 300)
    scores = dict(
        collect_sorted_tuples(
            classifier.score(documents(spark, (r[:2] for r in rows))), "doc_id", "score"
        )
    )
    assert (
        sum((scores[doc_id] >= 0.7) == bool(label) for doc_id, _, label in rows) >= 297
    )


def test_insults_compress_better_with_toxic_dictionary(classifier):
    toxic_lengths = classifier.compressed_lengths([word.encode() for word in INSULTS])
    benign_lengths = classifier.compressed_lengths(
        prose(random.Random(2), 200).encode().split()
    )
    assert toxic_lengths[:, 0].max() < benign_lengths[:, 0].min()
    assert toxic_lengths[:, 1].mean() > benign_lengths[:, 1].mean() + 3


def test_scores_edge_case_rows_without_shuffle(spark, classifier):
    benign_text = prose(random.Random(3), 400_000)
    toxic_text = benign_text + " Nitwit, DOLT! twerp"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, benign_text),
        (None, toxic_text),
        (None, toxic_text),
    ]
    scored_df = classifier.score(
        with_conflicting_columns(documents(spark, rows), "score")
    )
    null, empty, punctuation, benign, toxic, duplicate = (
        score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")
    )
    assert 0 <= null == empty == punctuation <= benign < 0.1
    assert 0.7 < toxic == duplicate <= 1
    assert "Exchange" not in get_physical_plan(scored_df)


def test_toxic_near_duplicates_do_not_inflate_benign_word_scores():
    rng = random.Random(4)
    benign_text = "lighthouse keepers polish brass lanterns nightly"
    toxic_text = f"{insulting(rng, 150)} {benign_text}"
    rows = examples(0, 300) + [
        (0, make_near_duplicate(rng, toxic_text, 1), 1) for _ in range(40)
    ]
    model = ToxicityClassifier.train(
        [row[1].encode() for row in rows], [row[2] for row in rows]
    )
    assert model.probabilities([benign_text.encode()])[0] < 0.1


@pytest.mark.parametrize("bounds", [{"max_docs": 0}, {"max_bytes": 10}])
def test_empty_training_sample_gives_probability_one_half(spark, bounds):
    untrained_model = fit(spark, examples(0, 20), **bounds)
    assert untrained_model.probabilities([b"nitwit dolt", b""]).tolist() == [0.5, 0.5]


def test_predicts_non_toxic_when_trained_without_toxic_examples():
    model = ToxicityClassifier.train([b"one text", b"and another"], [0, 0])
    assert model.probabilities([b"nitwit dolt"])[0] < 0.1
