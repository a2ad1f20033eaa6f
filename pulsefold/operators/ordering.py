"""Build sorted range partitions that are too large to sort in a single task."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], num_partitions: int, num_runs: int
) -> DataFrame:
    """Range-partition `df` by `keys` and sort each partition ascending using `num_runs` tasks.

    A sort holds rows uncompressed, at many times the output file size. Each task therefore sorts
    and compresses a subrange, and only the compressed blocks are shuffled to the final partitions.
    """
    sorted_df = df.repartitionByRange(
        num_partitions * num_runs, *keys
    ).sortWithinPartitions(*keys)
    if num_runs == 1:
        return sorted_df

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch_index, batch in enumerate(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            compressed = [sink.getvalue().to_pybytes()]
            yield pa.record_batch(
                {"run": run_id, "number": [batch_index], "block": compressed}
            )

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch["block"]):
            yield from pa.ipc.open_stream(block.as_py())

    return (
        sorted_df.mapInArrow(compress_batches, "run int, number long, block binary")
        .repartitionById(num_partitions, expr(f"int(run div {num_runs})"))
        .sortWithinPartitions("run", "number")
        .mapInArrow(decompress_batches, df.schema)
    )
