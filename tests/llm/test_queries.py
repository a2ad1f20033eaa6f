"""Tests for the corpus queries and pipeline on sample and empty tables."""

import hashlib
import html
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pulsefold.llm import queries, sql
from tests.compare import assert_tables_equal
from tests.llm.brute_force import (
    contamination,
    jaccard_components,
    remove_duplicate_substrings,
)
from tests.llm.corpora import sort_rows, collect_sorted_tuples, with_conflicting_columns

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")
QUERIES = [
    queries.balanced_source_mix,
    queries.page_main_text,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.repeated_span_removal,
    queries.masked_likelihood_scores,
    queries.near_duplicate_components,
    queries.benchmark_contamination,
    queries.addressable_token_ids,
    queries.nearest_embeddings,
    corpus_pipeline.run,
]


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


@pytest.fixture(scope="module")
def empty_corpus_dir(tmp_path_factory, sample_dir):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{table}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_queries_return_no_rows_for_empty_tables(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS),
    ],
    ids=["contamination", "embeddings"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_tables_equal(
            query(spark, sample_dir), connection.sql(statement).to_arrow_table()
        )


def test_page_main_text_extracts_article_content(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", page[page.index("<article>") : page.index("</article>")]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = read_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_tuples(
        queries.page_main_text(spark, sample_dir)
    ) == sort_rows(expected)


def test_toxicity_recall_and_specificity_on_held_out_labels(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "toxic"))
    held_out = queries.toxicity_scores(spark, sample_dir).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in held_out
    )
    assert confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]


def test_classifier_flags_spam_hosts_and_sets_verdict_when_no_rule_matches(
    spark, sample_dir
):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert all((row.block_probability > 0.5) == ("-" in row.host) for row in rows)
    fallback_verdicts = {
        ("-" in row.host, row.verdict) for row in rows if row.rule is None
    }
    assert fallback_verdicts == {(True, "block"), (False, "allow")}


def test_repeated_span_removal_matches_brute_force(spark, sample_dir):
    reference_rows = remove_duplicate_substrings(
        read_rows(sample_dir, "documents", "doc_id", "text"), 200
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_text),
            len(removed_spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, n_bytes, deduped_text, removed_spans in reference_rows
    ]
    assert collect_sorted_tuples(
        queries.repeated_span_removal(spark, sample_dir)
    ) == sort_rows(expected)


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir, tmp_path):
    docs_df = queries.read(spark, sample_dir, "documents")
    edge_case_rows = [
        (None,) * 5,
        (-1, "", "en", None, 0),
        *[(-2, "a twin row", None, "src1", None)] * 2,
    ]
    docs_df = docs_df.union(spark.createDataFrame(edge_case_rows, docs_df.schema))
    results = [collect_sorted_tuples(docs_df, "doc_id", "text")]
    for name, apply_stage in corpus_pipeline.STAGES:
        assert tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        conflicting_df = with_conflicting_columns(
            docs_df, "score", "hit_words", "copies", "row", "start"
        )
        apply_stage(spark, conflicting_df, sample_dir).write.parquet(
            str(tmp_path / name)
        )
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(collect_sorted_tuples(docs_df, *docs_df.columns[:2]))
    input_rows, non_toxic, deduped, decontaminated, mixed, written = results

    toxic_ids = {
        doc_id
        for doc_id, label in read_rows(sample_dir, "labels", "doc_id", "toxic")
        if label
    }
    assert len(toxic_ids & {doc_id for doc_id, _ in non_toxic}) < 0.2 * len(toxic_ids)
    assert len(non_toxic) > 0.85 * len(input_rows) and {(None, None), (-1, "")} <= set(
        non_toxic
    )

    rows_with_components = zip(non_toxic, jaccard_components(non_toxic))
    assert deduped == sort_rows(
        {
            row
            for row, (doc_id, _, min_doc_id, _) in rows_with_components
            if doc_id == min_doc_id
        }
    )

    overlaps = contamination(
        deduped, read_rows(sample_dir, "benchmark", "item_id", "text"), 10
    )
    assert (
        decontaminated
        == [row for row, (_, _, hits, _) in zip(deduped, overlaps) if not hits]
        != deduped
    )

    def count_words(rows: list[tuple]) -> int:
        return sum(len((text or "").encode().split()) for _, text in rows)

    assert count_words(mixed) == pytest.approx(
        1.5 * count_words(decontaminated), rel=0.005
    )
    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    assert Counter(row[0] for row in written) == Counter(row[0] for row in mixed)
