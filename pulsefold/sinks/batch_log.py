"""Append-only Parquet tables with one directory per batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulsefold.operators.columns import conform_to_schema
from pulsefold.schemas import INT, LONG, struct_of
from pulsefold.sinks.partitioned import Partitioning
from pulsefold.storage import read_or_empty


class BatchLog:
    """An append-only table with idempotent writes: a replayed batch overwrites its directory."""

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

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. It spans few partitions, so it is not shuffled first."""
        (
            self.partitioning.label(conform_to_schema(df, self.schema))
            .write.partitionBy(self.partitioning.name)
            .option("partitionOverwriteMode", "static")
            .parquet(f"{self.path}/batch={batch_id}", mode="overwrite")
        )

    def read(self, predicate: str = "true") -> DataFrame:
        """Read the table. Predicates on `batch` or the partition column prune partitions."""
        schema = struct_of(self.schema, batch=LONG, **{self.partitioning.name: INT})
        return (
            read_or_empty(self.spark, self.path, schema)
            .filter(predicate)
            .select(*self.schema.names)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch without listing the other batch directories."""
        schema = struct_of(self.schema, **{self.partitioning.name: INT})
        batch_df = read_or_empty(self.spark, f"{self.path}/batch={batch_id}", schema)
        return batch_df.select(*self.schema.names)
