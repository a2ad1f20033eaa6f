"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. All stages but the last return only the `documents` columns.
Texts are never truncated, and nulls in other columns pass through. Identical rows are treated the
same way, and count as duplicates during deduplication. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.llm import queries
from pulsefold.llm.decontamination import find_contamination
from pulsefold.llm.jaccard_join import JaccardJoin, deduplicate_by_component
from pulsefold.llm.mixing import apply_mix
from pulsefold.llm.staging import stage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on `sf_dir` labels. Keep null/empty texts."""
    scored = queries.train_toxicity_classifier(spark, sf_dir).score(docs)
    return scored.filter(scored.score < queries.TOXICITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per cluster of exact or near duplicates, and all texts with no words."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return deduplicate_by_component(docs, JaccardJoin().components(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark n-gram. Keep null and empty texts."""
    docs_with_hits = find_contamination(docs, queries.read(spark, sf_dir, "benchmark"))
    return docs_with_hits.filter("size(hit_words) = 0").select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times so every source, including null, meets its target."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return apply_mix(docs, queries.plan_production_mix(docs))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token IDs for each row, including duplicates, and return its location and checksum."""
    return queries.write_and_verify_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir), name)
    return docs
