"""Base class for streaming jobs, each with a folder, a checkpoint and a micro-batch handler."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from pulsefold.schemas import WORKOUT_TEXT
from pulsefold.settings import DEFAULTS, Settings


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint in `folder`.

    Restarting a job on the same folder resumes it. Spark replays the in-progress batch with the
    same id, so `apply` must be idempotent and neither lose nor duplicate rows. The checkpoint,
    tables and settings are coupled: to change any of them, use a new folder.
    """

    inputs: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self.spark = spark
        self.folder = folder
        self.settings = settings

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with one stream per entry of `inputs`, from any replayable source.

        If `every` is set to a trigger interval, such as "5 minutes", the job keeps running.
        Otherwise it processes the available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan. Only its filters and projections push down to the source."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""


def union_streams(raw_records: DataFrame, raw_workouts: DataFrame) -> DataFrame:
    """Union both streams into one that `scan_records` and `scan_workouts` can split again."""
    record = struct("type", "unit", "value", "start_date", "end_date").alias("record")
    workout = struct(*WORKOUT_TEXT.names).alias("workout")
    return raw_records.select("subject_id", record).unionByName(
        raw_workouts.select("subject_id", workout), allowMissingColumns=True
    )
