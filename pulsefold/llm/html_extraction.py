"""Extract the main content of web pages by classifying text blocks with a decision tree."""

from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, xxhash64

from pulsefold.llm.html_blocks import FEATURES, extract_block_features
from pulsefold.llm.html_layouts import generate_labelled_blocks
from pulsefold.llm.texts import map_texts
from pulsefold.llm.trees import Tree, grow_tree


def extract_page_blocks(pages_df: DataFrame) -> DataFrame:
    """Explode `(page_id, html)` into one row per block, with `position`, `text` and `FEATURES`.

    Label some of these rows to train a classifier for your own sites with `fit_block_tree`.
    """

    def extract_blocks(batch: list[bytes]) -> list[list]:
        parsed = (
            zip(*extract_block_features(html.decode(errors="replace")))
            for html in batch
        )
        return [
            [
                [(text, *map(float, features)) for text, features in page]
                for page in parsed
            ]
        ]

    fields = ", ".join(f"{name}: double" for name in FEATURES)
    blocks = map_texts(
        extract_blocks, f"blocks array<struct<text: string, {fields}>>", "html"
    )["blocks"]
    exploded_df = pages_df.select(
        "page_id", posexplode(blocks).alias("position", "block")
    )
    return exploded_df.select("page_id", "position", "block.*")


def fit_block_tree(labelled_df: DataFrame, max_rows: int = 50_000) -> Tree:
    """Train a tree to predict `is_content` from `FEATURES` on up to `max_rows` hash-sampled blocks.

    Rows with a null feature or label are dropped. If no rows remain, the tree rejects every block.
    """
    columns = [*FEATURES, "is_content"]
    sample_df = (
        labelled_df.dropna(subset=columns)
        .orderBy(xxhash64(*labelled_df.columns))
        .limit(max_rows)
    )
    return _fit_tree(sample_df.select(*columns).collect())


def default_block_tree() -> Tree:
    """Train the default classifier on the built-in synthetic dataset of common page layouts."""
    return _fit_tree(generate_labelled_blocks())


def extract_main_text(pages_df: DataFrame, tree: Tree) -> DataFrame:
    """Add or replace a `text` column with the article extracted from each page's full `html`.

    Character references are decoded, whitespace within a block is collapsed, and content blocks
    are joined with newlines. Null pages, empty pages and pages without an article yield an empty
    string. Rows are processed independently without a shuffle, so duplicates get identical results.
    """

    def extract_articles(batch: list[bytes]) -> list[list[str]]:
        parsed = [
            extract_block_features(html.decode(errors="replace")) for html in batch
        ]
        features = np.array(
            [row for _, page_features in parsed for row in page_features], float
        )
        is_content = iter(tree.predict(features.reshape(-1, len(FEATURES))) >= 0.5)
        return [
            [
                "\n".join(compress(texts, [next(is_content) for _ in texts]))
                for texts, _ in parsed
            ]
        ]

    return pages_df.withColumn(
        "text", map_texts(extract_articles, "text string", "html")["text"]
    )


def _fit_tree(rows: list[tuple]) -> Tree:
    samples = np.array(rows, float).reshape(-1, len(FEATURES) + 1)
    if not len(samples):
        return Tree(0.0)
    return grow_tree(
        samples[:, :-1], samples[:, -1], np.ones(len(samples)), depth=8, min_leaf=10
    )
