"""Queries that run each operator on a full table in a data directory, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, crc32, expr, lit, split

from pulsefold.llm.decontamination import find_contamination
from pulsefold.llm.html_extraction import default_block_tree, extract_main_text
from pulsefold.llm.jaccard_join import JaccardJoin
from pulsefold.llm.mixing import assign_cyclic_weights, plan_mix
from pulsefold.llm.pseudo_likelihood import MaskedLanguageModel
from pulsefold.llm.substring_dedup import remove_repeated_spans
from pulsefold.llm.token_store import TextEncoder, TokenStore
from pulsefold.llm.top_k_search import quantize, top_inner_products
from pulsefold.llm.toxicity import ToxicityClassifier
from pulsefold.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlClassifier,
    classify_urls,
    url_host,
)
from pulsefold.sources.tables import table_path
from pulsefold.storage import make_unique_path

TOXICITY_THRESHOLD = 0.7

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Hostname keywords that indicate gambling, drug, adult, tracking and link-farm sites.
SPAM_HOST_WORDS = (
    "ads adult bets casino jackpot pills poker porn spam viagra xxx".split()
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights (3, 1, 2), a 150% word budget and up to two repeats."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), share=1.5, max_repeats=2
    )


def balanced_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the mix, along with its source's size and target."""
    plan = plan_production_mix(read(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    extracted = extract_main_text(read(spark, data_dir, "pages"), default_block_tree())
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train a toxicity classifier on the labels table, excluding the holdout set."""
    train_labels = read(spark, data_dir, "labels").filter(~_is_held_out())
    return ToxicityClassifier.fit(read(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = train_toxicity_classifier(spark, data_dir).score(
        read(spark, data_dir, "documents")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 3 <=> 1")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a spam classifier.

    The tree model is trained on the same pages, labelled by whether the host has a spam keyword.
    It uses only structural URL features, never the keywords themselves.
    """
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    host_words = split(url_host(), "[^a-z]+")
    labelled = pages.withColumn(
        "blocked", arrays_overlap(host_words, lit(SPAM_HOST_WORDS))
    )
    classified = classify_urls(pages, URL_RULES, UrlClassifier.fit(labelled))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return removal statistics per document."""
    return remove_repeated_spans(
        read(spark, data_dir, "documents"), length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def masked_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked language model fit on the corpus."""
    docs = read(spark, data_dir, "documents")
    scored = MaskedLanguageModel.fit(docs).score(docs)
    return scored.select(
        "doc_id", "n_words", "pseudo_log_likelihood", "pseudo_perplexity"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 75%.
    """
    components = JaccardJoin(width=5, percent=75).components(
        read(spark, data_dir, "documents")
    )
    return components.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read(spark, data_dir, "benchmark"), window=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def write_and_verify_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write `docs` to a new token store and read back each document's offset, length and checksum.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
    variable.
    """
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoder = TextEncoder(
        os.path.join(directory, "word_bpe_49k.json"), end_id=1, word_by_word=True
    )
    store = TokenStore(docs.sparkSession, make_unique_path(docs.sparkSession, "tokens"))
    store.write(docs, encoder)
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def addressable_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and return the location and checksum of their stored token ids."""
    return write_and_verify_tokens(read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding, by quantized inner product."""
    vectors = quantize(
        read(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=64
    )
    neighbours = top_inner_products(vectors.filter("id % 20 = 0"), vectors, k=20)
    return neighbours.withColumnRenamed("id", "vec_id")
