"""Partitioned Parquet tables with exactly-once batch updates.

A batch rewrites only the affected partitions, using Spark's dynamic partition overwrite. That
overwrite is not atomic across partitions, so the new rows are first staged in the table's
`_journal` directory. An interrupted overwrite is replayed from there, which avoids applying the
batch twice or losing a partition. Any Parquet reader can read the table. Concurrent writers are
not supported.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from pulsefold.operators.columns import conform_to_schema
from pulsefold.schemas import INT, struct_of
from pulsefold.sinks.journal import Journal
from pulsefold.storage import Folder, read_or_empty, store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Partitioning:
    """A partition column name and the SQL expression that computes its integer value.

    The expression must have low cardinality, since jobs collect partition values to the driver.
    """

    name: str
    expression: str

    def of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values of `df`."""
        return df.selectExpr(f"sort_array(collect_set({self.expression}))").first()[0]

    def among(self, partitions: Sequence[int]) -> str:
        """Build a SQL predicate that selects only `partitions`."""
        return (
            f"{self.name} IN ({', '.join(map(str, partitions))})"
            if partitions
            else "false"
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add the partition column."""
        return df.withColumn(self.name, expr(self.expression))


def by_month(date_expr: str) -> Partitioning:
    """Partition by the month of a date expression, as in `month=202412`."""
    return Partitioning("month", f"year({date_expr}) * 100 + month({date_expr})")


def by_utc_month(epoch_seconds_expr: str) -> Partitioning:
    """Partition by the UTC month of an expression in Unix epoch seconds."""
    return by_month(f"date_from_unix_date(int(floor({epoch_seconds_expr} / 86400)))")


def by_subject(spark: SparkSession, path: str, num_buckets: int) -> Partitioning:
    """Partition by a hash of the subject ID, so that each subject's rows share one partition.

    `num_buckets` is persisted under `path` on first use and that value is reused afterwards, since
    existing rows could not be located with a different bucket count.
    """
    folder = Folder(spark, path)
    if not folder.has("_buckets"):
        folder.write_note("_buckets", num_buckets)
    return Partitioning(
        "bucket", f"pmod(hash(subject_id), {folder.read_note('_buckets'):d})"
    )


def by_month_and_subject(
    date_expr: str, subject_partitioning: Partitioning
) -> Partitioning:
    """Partition each month into at most 1000 subject buckets, as in `month_bucket=202412007`."""
    return Partitioning(
        "month_bucket",
        f"({by_month(date_expr).expression}) * 1000 + {subject_partitioning.expression}",
    )


class PartitionedTable:
    """A partitioned table at `path`. Methods that take a `batch_id` are idempotent per batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning,
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self.schema = schema.toNullable()
        self._stored_schema = struct_of(self.schema, **{partitioning.name: INT})
        self._journal = Journal(spark, f"{path}/_journal")

    def read(self, predicate: str = "true") -> DataFrame:
        """Read the table. A predicate on the partition column prunes partitions."""
        df = read_or_empty(self.spark, self.path, self._stored_schema)
        return df.filter(predicate).drop(self.partitioning.name)

    def begin(self, batch_id: int | None) -> bool:
        """Replay any interrupted overwrite and return whether the batch still needs to be applied.

        Writers call this before reading the table. A change without a batch ID is always applied.
        """
        self._publish()
        return batch_id is None or not self._journal.has_finished(f"batch-{batch_id}")

    def hold(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize `df` for reuse within a batch, overwriting the previous batch's copy."""
        return store(df, f"{self.path}/_work/{name}")

    def rewrite(
        self,
        partitions: Sequence[int],
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite `partitions` with the result of applying `transform` to their rows."""
        if not self.begin(batch_id) or not partitions:
            return
        updated_df = transform(self.read(self.partitioning.among(partitions)))
        output_df = self.partitioning.label(conform_to_schema(updated_df, self.schema))
        # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        staged_df = self._journal.stage(
            output_df.hint("rebalance", self.partitioning.name)
        )
        staged_partitions = set(self.partitioning.of(staged_df))
        if unexpected_partitions := staged_partitions - set(partitions):
            raise ValueError(
                f"Rows would replace the unread partitions {sorted(unexpected_partitions)}"
            )
        change_name = None if batch_id is None else f"batch-{batch_id}"
        table_dir = Folder(self.spark, self.path)
        empty_partitions = sorted(set(partitions) - staged_partitions)
        to_truncate = [
            part
            for part in empty_partitions
            if table_dir.has(f"{self.partitioning.name}={part}")
        ]
        self._journal.seal(change_name, emptied=to_truncate)
        self._publish()
        logger.info("Rewrote %d partitions of %s", len(partitions), self.path)

    def replace(self, df: DataFrame, partitions: Sequence[int]) -> None:
        """Overwrite the whole table with `df`, whose rows must all belong to `partitions`."""
        self.begin(None)
        existing_partitions = {
            int(name.split("=")[1]) for name in Folder(self.spark, self.path).entries()
        }
        self.rewrite(sorted(existing_partitions | set(partitions)), lambda _: df)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the affected partitions with `merge_fn(target_df, changes_df)`."""
        if self.begin(batch_id):
            source_df = self.hold(changes_df, "changes")
            self.rewrite(
                self.partitioning.of(source_df),
                lambda target_df: merge_fn(target_df, source_df),
                batch_id,
            )

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Upsert `changes_df`: replace rows that match on non-null `keys` and insert the rest.

        The keys must determine the partition.
        """

        def apply_upsert(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return target_df.join(source_df, list(keys), "left_anti").unionByName(
                source_df
            )

        self.merge(changes_df, apply_upsert, batch_id)

    def accumulate(
        self, increments_df: DataFrame, keys: Sequence[str], batch_id: int
    ) -> None:
        """Add `increments_df` to the existing rows, summing each non-key column by `keys`."""
        sum_exprs = [
            f"sum(`{name}`) AS `{name}`"
            for name in self.schema.names
            if name not in keys
        ]

        def sum_by_key(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return (
                target_df.unionByName(source_df)
                .groupBy(*keys)
                .agg(*map(expr, sum_exprs))
            )

        self.merge(increments_df, sum_by_key, batch_id)

    def _publish(self) -> None:
        if not (change := self._journal.pending()):
            return
        staged_df = self._journal.rows(self._stored_schema)
        partition_col = self.partitioning.name
        writer = staged_df.write.partitionBy(partition_col).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite")
        # Dynamic overwrite skips partitions that receive no rows, so truncate them explicitly.
        for partition in change["emptied"]:
            empty_df = staged_df.drop(partition_col).filter("false")
            empty_df.write.parquet(
                f"{self.path}/{partition_col}={partition}", mode="overwrite"
            )
        self._journal.finish(change)
