"""Classify URLs with explicit rules, falling back to gradient-boosted trees if no rule matches.

Parsing, features, suffix statistics and tree inference all use built-in Spark expressions, so
no Python runs on executors. Only training collects rows, and only a bounded sample of features.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from pulsefold.llm.trees import BoostedTrees
from pulsefold.storage import make_unique_path, store

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_SUFFIX_KINDS = ("top_level", "domain", "extension")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching the path prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """Host and path, as in `example.com/en/`."""
        return self.host + self.path


def url_host() -> Column:
    """Extract the host of `url`, from the first `://` up to `/`, `?` or `#`, lowercasing A-Z."""
    return translate(_url_part(1), string.ascii_uppercase, string.ascii_lowercase)


def url_path() -> Column:
    """Extract the path of `url`, from the end of the host up to `?` or `#`."""
    return _url_part(2)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each URL's `host`, `path`, and matching `rule` and `verdict` (null if unmatched).

    The longest rule takes precedence, then the first listed. Columns with these names are replaced.
    """
    host, path = col("host"), col("path")
    rule_expr, verdict_expr = (when(lit(False), ""),) * 2
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_expr = rule_expr.when(is_match, rule.name)
        verdict_expr = verdict_expr.when(is_match, rule.verdict)
    parsed_df = pages.withColumns({"host": url_host(), "path": url_path()})
    return parsed_df.withColumns({"rule": rule_expr, "verdict": verdict_expr})


@dataclass(frozen=True)
class UrlClassifier:
    """Gradient-boosted trees over lexical URL features and statistics for common suffixes."""

    trees: BoostedTrees
    suffixes: DataFrame

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_rows: int = 20_000,
        n_trees: int = 24,
        depth: int = 3,
        learning_rate: float = 0.3,
        min_suffix_urls: int = 20,
    ) -> "UrlClassifier":
        """Train on `(url, blocked)` rows after dropping null labels and duplicates.

        Args:
            max_rows: Maximum number of URLs used to fit the trees, sampled by hash. Suffix
                statistics are computed over all URLs.
            min_suffix_urls: Minimum number of URLs per suffix. Rarer suffixes are treated as
                unknown, since their block rate would mostly leak the labels.
        """
        examples = labelled_df.select("url", col("blocked").cast("int")).dropna(
            subset="blocked"
        )
        examples = examples.distinct()
        suffix_structs = [
            struct(lit(k).alias("kind"), s.alias("suffix"))
            for k, s in _suffixes().items()
        ]
        suffix_stats = store(
            examples.select(inline(array(*suffix_structs)), "blocked")
            .groupBy("kind", "suffix")
            .agg(expr("avg(blocked) AS blocked_share"), expr("count(*) AS urls"))
            .filter(col("urls") >= min_suffix_urls),
            make_unique_path(labelled_df.sparkSession, "url-suffixes"),
        )
        sampled_df = examples.orderBy(xxhash64("url"), "url", "blocked").limit(max_rows)
        features_df, features = _featurize(sampled_df, suffix_stats)
        rows = sorted(features_df.select("row.blocked", *features).collect())
        matrix = np.array(rows, float).reshape(-1, 1 + len(features))
        trees = BoostedTrees.fit(
            matrix[:, 1:], matrix[:, 0], n_trees, depth, learning_rate
        )
        return cls(trees, suffix_stats)

    def score(self, pages: DataFrame) -> DataFrame:
        """Add or replace a `block_probability` column, predicted from each page's `url`."""
        features_df, features = _featurize(
            pages.drop("block_probability"), self.suffixes
        )
        return features_df.select(
            "row.*", self.trees.probability(features).alias("block_probability")
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each `url` by its matching rule, or else block if the probability exceeds `threshold`.

    Null URLs are treated as empty. Without `://`, host and path are empty. Rows are classified
    independently, so duplicates get the same verdict. A classifier fitted without labels allows all.

    Returns:
        `pages` with `host`, `path`, `rule`, `verdict` and `block_probability`, replacing any
        existing columns with those names.
    """
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    scored_df = apply_rules(classifier.score(pages), rules)
    return scored_df.withColumn("verdict", coalesce("verdict", model_verdict))


def lexical_features() -> dict[str, Column]:
    """Return feature expressions derived from the `url` string alone, keyed by name."""
    url = _url()
    host = url_host()
    path = url_path()
    query = _url_part(3)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_labels": _count(host, r"[^.]+"),
        "host_hyphens": _count(host, "-"),
        "host_digit_ratio": _digit_ratio(host),
        "path_length": F.length(path),
        "depth": _count(path, r"[^/]+"),
        "digit_ratio": _digit_ratio(url),
        "entropy": _char_entropy("url"),
        "query_length": F.length(query),
        "parameters": _count(query, r"[^&]+"),
        "empty_parameters": _count(query, r"=(&|\z)"),
    }


def _featurize(
    pages: DataFrame, suffix_stats: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Return a feature DataFrame, with each page nested in a `row` struct, and its feature columns."""
    lexical_exprs = lexical_features()
    features_df = pages.select(struct("*").alias("row"), _url().alias("url"))
    features_df = features_df.withColumns(lexical_exprs | _suffixes())
    features = [col(name) for name in lexical_exprs]
    for kind in _SUFFIX_KINDS:
        # Spark broadcasts the stored statistics if they are small, or else splits skewed partitions.
        stats_df = suffix_stats.filter(col("kind") == kind).selectExpr(
            f"suffix AS {kind}",
            f"blocked_share AS {kind}_share",
            f"urls AS {kind}_urls",
        )
        features_df = features_df.join(stats_df, kind, "left")
        features_df = features_df.fillna({f"{kind}_share": 0.5, f"{kind}_urls": 0})
        features += [col(f"{kind}_share"), col(f"{kind}_urls")]
    return features_df, features


def _suffixes() -> dict[str, Column]:
    host = url_host()
    extension = lower(regexp_extract(url_path(), r"\.([A-Za-z0-9]{1,8})\z", 1))
    suffix_exprs = (
        substring_index(host, ".", -1),
        substring_index(host, ".", -2),
        extension,
    )
    return dict(zip(_SUFFIX_KINDS, suffix_exprs))


def _url() -> Column:
    return coalesce(col("url").cast("string"), lit(""))


def _url_part(group_index: int) -> Column:
    return regexp_extract(_url(), _URL_PARTS, group_index)


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _digit_ratio(text: Column) -> Column:
    return _count(text, "[0-9]") / greatest(F.length(text), lit(1))


def _char_entropy(column: str) -> Column:
    """Return the Shannon entropy of a string column, in bits per character."""
    length = F.length(column)

    def add_entropy_term(acc: Column, character: Column) -> Column:
        frequency = 1 - F.length(replace(column, character)) / length
        return acc - coalesce(frequency * log2(frequency), lit(0.0))

    characters = array_distinct(split(column, ""))
    return when(
        length > 0, aggregate(characters, lit(0.0), add_entropy_term)
    ).otherwise(0.0)
