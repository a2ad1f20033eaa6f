"""An exact Jaccard self-join on word shingles, using a token-group matrix.

The index follows Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021).

1. Documents with identical shingles are deduplicated into one set.
2. Similar sets are partitioned into groups of bounded size. Grouping affects speed, not recall.
3. The matrix records which groups contain which tokens. A set's overlap with a group's token union
   is an upper bound on its overlap with every member.
4. Each set is verified exactly against only the groups whose bound reaches the threshold.

Common tokens, which occur in many groups, count towards every bound. A set that could reach the
threshold on those alone is flagged as `crowded`. Crowded sets are matched through a second, smaller
matrix of their rarest tokens, which treats an already connected cluster as a single group. This
avoids all-pairs comparison even when one cluster covers much of the corpus.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from pulsefold.llm import token_groups
from pulsefold.llm.sharing import share
from pulsefold.llm.shingles import shingle_sets
from pulsefold.llm.staging import in_turn, stage
from pulsefold.llm.texts import ROW_KEY, map_texts, row_key, text_bytes
from pulsefold.operators.components import connected_components
from pulsefold.operators.skew import join_skewed_aggregate


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    Words are split on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit
    hashes. A text of fewer than `width` words is one shingle. A null text, or one without words,
    has no shingles and matches nothing. Only `width` and `percent` affect the result.

    Attributes:
        group_sets: Approximate maximum number of sets per group.
        group_tokens: Approximate maximum number of tokens per group.
        bucket_tokens: Approximate number of matrix entries per task.
        max_groups: Tokens that occur in more groups than this are treated as common.
        hot_sets: Tokens estimated to occur in at least this many sets are marked common up front.
        max_hot_tokens: Maximum number of hot tokens to broadcast.
    """

    width: int = 5
    percent: int = 75
    group_sets: int = 512
    group_tokens: int = 1 << 18
    bucket_tokens: int = 1 << 20
    max_groups: int = 16
    hot_sets: int = 1 << 15
    max_hot_tokens: int = 1 << 20

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def components(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Find the connected components of the document similarity graph.

        Every row of `(doc_id, text)` gets a result, and other columns are ignored. Duplicate rows
        count as copies of each other. Rows with a null id are matched, but a null id is never
        chosen to identify a component.

        Args:
            count_links: Add `n_links`, the number of other rows that each row matches. This
                requires comparing all distinct texts in a cluster, which finding components
                alone does not.

        Returns:
            `doc_id`, `n_shingles`, `component_id` (the minimum id in the row's component), and
            the row key and `is_first` flag used by `deduplicate_by_component`.
        """
        profile = map_texts(
            partial(token_groups.profile, self.width), token_groups.PROFILE_SCHEMA
        )
        profiled = docs.select("doc_id", *row_key(), profile.alias("profile"))
        profiles = stage(profiled.select("doc_id", *ROW_KEY, "profile.*"), "profiles")
        sets = stage(_distinct_sets(profiles), "sets")
        grouped = stage(self._group(sets), "groups")
        texts = docs.select(*row_key(), text_bytes().alias("text"))
        bounds = stage(self._bound(texts, sets, grouped), "bounds")
        candidates = texts.join(_with_probes(bounds), ROW_KEY).dropDuplicates(ROW_KEY)
        candidates = stage(candidates, "involved")

        links = stage(self._open(candidates), "links")
        roots = _find_set_components(links)
        known_roots = roots.limit(0) if count_links else roots
        extra_groups = stage(
            self._further_groups(candidates.filter("crowded"), known_roots), "further"
        )
        if not extra_groups.isEmpty():
            new_targets = expr("array_except(coalesce(further, array()), targets)")
            second_pass = candidates.join(extra_groups, "set", "left").withColumn(
                "targets", new_targets
            )
            extra_links = stage(self._open(second_pass), "links")
            links = links.unionByName(extra_links)
            roots = _find_set_components(
                extra_links.select("set", "root").unionByName(roots)
            )
        return _label_documents(profiles, sets, roots, links if count_links else None)

    def _group(self, sets: DataFrame) -> DataFrame:
        """Cluster sets by their most frequent min-hash token, splitting up oversized clusters."""
        min_hashes = sets.select("set", "n_shingles", explode("marks").alias("family"))
        clusters = min_hashes.groupBy("family").agg(
            expr("count(*) AS popularity"),
            self._parts(col("n_shingles")).alias("n_groups"),
        )
        by_set = join_skewed_aggregate(
            min_hashes, clusters.filter("popularity > 1"), "family"
        ).groupBy("set")
        best_clusters = by_set.agg(
            expr("max(struct(popularity, family, n_groups)) AS best")
        )
        return (
            sets.join(best_clusters, "set", "left")
            .withColumn("family", expr("coalesce(best.family, set)"))
            .withColumn("n_groups", expr("coalesce(best.n_groups, 1)"))
            .withColumn("group", _random_group(col("family"), col("n_groups"), draw=0))
            .drop("digest", "sampled", "first", "best")
        )

    def _parts(self, n_shingles: Column) -> Column:
        """Build an aggregate for the number of groups needed, ignoring sets with a null size."""
        load_factor = greatest(
            count(n_shingles) / self.group_sets, F.sum(n_shingles) / self.group_tokens
        )
        return greatest(ceil(load_factor), lit(1))

    def _bound(
        self, texts: DataFrame, sets: DataFrame, grouped: DataFrame
    ) -> DataFrame:
        """Return the candidate sets with their qualifying `targets` and `crowded` flag."""
        n_tokens = sets.agg(F.sum("n_shingles")).first()[0] or 1
        n_buckets = math.ceil(n_tokens / self.bucket_tokens)
        hot_tokens = share(sets.sparkSession, self._hot_tokens(sets))

        def build_entries(batches):
            return token_groups.matrix_entries(
                self.width, n_buckets, hot_tokens.value, batches
            )

        def compute_overlaps(bucket):
            return token_groups.bucket_overlaps(self.max_groups, bucket)

        members = texts.join(grouped.select(*ROW_KEY, "set", "group"), ROW_KEY)
        matrix = members.select("set", "group", "text").mapInArrow(
            build_entries, token_groups.ENTRY_SCHEMA
        )
        set_overlaps = (
            in_turn(matrix, "bucket", n_buckets)
            .applyInArrow(compute_overlaps, token_groups.OVERLAP_SCHEMA)
            .groupBy("set", "group")
            .agg(expr("sum(overlap) AS overlap"))
            .groupBy("set")
            .agg(
                expr("sum(if(group IS NULL, overlap, 0)) AS common"),
                expr(
                    "collect_list(if(group IS NULL, NULL, struct(group, overlap))) AS rare"
                ),
            )
        )

        def meets_threshold(overlap: Column) -> Column:
            return 100 * (overlap + col("common")) >= self.percent * col("n_shingles")

        target_groups = F.filter("rare", lambda bound: meets_threshold(bound.overlap))[
            "group"
        ]
        return (
            grouped.join(set_overlaps, "set")
            .withColumns({"targets": target_groups, "crowded": meets_threshold(lit(0))})
            .filter("crowded OR size(targets) > 0")
            .drop("rare", "common")
        )

    def _hot_tokens(self, sets: DataFrame) -> np.ndarray:
        """Find tokens that would skew their bucket. Missing one only affects load balance."""
        token_counts = (
            sets.select(explode("sampled").alias("token")).groupBy("token").count()
        )
        hot = token_counts.filter(
            col("count") * token_groups.SAMPLE_ONE_IN >= self.hot_sets
        )
        tokens = (
            hot.orderBy(desc("count"), "token")
            .limit(self.max_hot_tokens)
            .toArrow()["token"]
        )
        return np.sort(tokens.to_numpy().view(np.uint64))

    def _open(self, candidates: DataFrame) -> DataFrame:
        """Verify each set against its `targets`, salting groups with many external queries."""
        queries = candidates.select(
            "group", "n_shingles", explode("targets").alias("target")
        )
        target_stats = queries.groupBy("target").agg(
            self._parts(expr("if(group = target, NULL, n_shingles)")).alias("slices"),
            expr("bool_or(group = target) AS asks_itself"),
        )
        set_targets = candidates.withColumn(
            "target", expr("explode(array_union(targets, array(group)))")
        )
        salts = "if(group = target, sequence(0L, slices - 1), array(pmod(xxhash64(set), slices)))"
        salted = (
            join_skewed_aggregate(set_targets, target_stats, "target")
            .selectExpr("*", "group = target AS member", f"explode({salts}) AS slice")
            .withColumn("asks", expr("NOT member OR asks_itself AND slice = 0"))
            .selectExpr(
                "target AS group", "slice", "set", "copies", "asks", "member", "text"
            )
        )
        verify = partial(token_groups.open_groups, self.width, self.percent)
        return (
            salted.repartition("group", "slice")
            .sortWithinPartitions("group", "slice", "set")
            .mapInArrow(verify, token_groups.VERIFIED_SET_SCHEMA)
            .filter("set != root OR n_links > 0")
        )

    def _further_groups(self, crowded: DataFrame, roots: DataFrame) -> DataFrame:
        """Find additional candidate groups (`further`) for each crowded set by prefix filtering.

        Two matching sets always share a prefix token, under any global token ordering. A unit is
        either a component of `roots` that exceeds the group size, or a group. For each pair of
        units only the smaller queries the other, and no unit queries itself.
        """
        width = self.width
        tokens = map_texts(
            lambda texts: [
                [hashes.view(np.int64) for hashes in shingle_sets(texts, width)]
            ],
            "tokens array<long>",
        )
        large_components = (
            roots.groupBy("root").count().filter(col("count") > self.group_sets)
        )
        units = crowded.join(
            join_skewed_aggregate(roots, large_components, "root"), "set", "left"
        ).select(
            "set",
            "group",
            expr(
                "struct(coalesce(count, 0) AS size, coalesce(root, group) AS id) AS unit"
            ),
            tokens["tokens"].alias("tokens"),
        )
        units = stage(units, "crowded")

        max_unmatched = expr(f"size(tokens) * {100 - self.percent}L div 100 AS spare")
        postings = units.select(
            "set", "unit", max_unmatched, explode("tokens").alias("token")
        )
        rarity_rank = F.row_number().over(
            Window.partitionBy("set").orderBy("count", "token")
        )
        with_counts = join_skewed_aggregate(
            postings, postings.groupBy("token").count(), "token"
        )
        ranked = with_counts.withColumn("rarity", rarity_rank)
        prefixes = ranked.filter("rarity <= spare + 1 AND count > 1").select(
            "set", "unit", "token"
        )
        matrix = prefixes.selectExpr("token", "unit AS other").distinct()
        matches = join_skewed_aggregate(prefixes, matrix, "token").filter(
            "other != unit AND other.size >= unit.size"
        )
        groups = units.selectExpr("unit AS other", "group AS target").distinct()
        queries = join_skewed_aggregate(
            matches.select("set", "other").distinct(), groups, "other"
        )
        return queries.groupBy("set").agg(collect_set("target").alias("further"))


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the first row of each component and every row without words, with all columns."""
    first_keys = components.filter("is_first").select(*ROW_KEY, "n_shingles").distinct()
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    rows = docs.select(*row_key(), struct("*").alias("row")).join(first_keys, ROW_KEY)
    return (
        rows.withColumn("twin", row_number)
        .filter("twin = 1 OR n_shingles = 0")
        .select("row.*")
    )


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Assign an id to each distinct shingle set, represented by its first document."""
    first_row = F.min(struct(_precedence(), "n_shingles", "marks", "sampled")).alias(
        "row"
    )
    return (
        profiles.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_row, expr("count(*) AS copies"))
        .select("digest", "copies", "row.*", *(f"row.first.{name}" for name in ROW_KEY))
        .withColumn("set", monotonically_increasing_id())
    )


def _precedence() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY).alias("first")


def _random_group(cluster: Column, n_groups: Column, draw: int) -> Column:
    """Assign each set to a pseudorandom group of the cluster, using `draw` as the seed."""
    index = pmod(xxhash64(*ROW_KEY, lit(draw)), n_groups)
    return when(index == 0, cluster).when(index > 0, xxhash64(cluster, index))


def _with_probes(bounds: DataFrame) -> DataFrame:
    """Probe each crowded set's own group and one from the largest cluster sharing its min-hash.

    These two targets per set connect most of a large cluster before prefix filtering runs.
    """
    min_hashes = bounds.filter("crowded").select(
        explode("marks").alias("mark"), "family", "n_groups"
    )
    largest = min_hashes.groupBy("mark").agg(
        expr("max(struct(n_groups, family)) AS largest")
    )
    probe_group = _random_group(col("largest.family"), col("largest.n_groups"), draw=1)
    all_targets = array_union("targets", array_compact(array("group", probe_group)))
    return (
        join_skewed_aggregate(
            bounds.withColumnRenamed("family", "mark"), largest, "mark", "left"
        )
        .withColumn(
            "targets", when(col("crowded"), all_targets).otherwise(col("targets"))
        )
        .select(*ROW_KEY, "set", "group", "n_shingles", "copies", "crowded", "targets")
    )


def _find_set_components(links: DataFrame) -> DataFrame:
    roots = connected_components(links.selectExpr("set AS node", "root AS neighbour"))
    return roots.withColumnRenamed("node", "set")


def _label_documents(
    profiles: DataFrame, sets: DataFrame, roots: DataFrame, links: DataFrame | None
) -> DataFrame:
    with_roots = sets.join(roots, "set", "left").withColumn(
        "root", coalesce("root", "set")
    )
    leaders = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    labels = join_skewed_aggregate(with_roots, leaders, "root").select(
        "digest", "set", "copies", "leader"
    )
    link_count_cols = []
    if links is not None:
        labels = labels.join(
            links.groupBy("set").agg(expr("sum(n_links) AS links")), "set", "left"
        )
        link_count_cols = [
            expr("coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links")
        ]
    leader = coalesce("leader", _precedence())
    return profiles.join(labels, "digest", "left").select(
        "doc_id",
        "n_shingles",
        leader["doc_id"].alias("component_id"),
        *link_count_cols,
        *ROW_KEY,
        (leader == _precedence()).alias("is_first"),
    )
