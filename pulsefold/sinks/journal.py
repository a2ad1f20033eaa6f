"""A write-ahead journal that stages a change so it can be replayed after a job failure."""

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulsefold.storage import Folder, store


class Journal:
    """A directory with the latest change's staged rows and a commit marker per finished change.

    A change goes through `stage`, `seal` and `finish`. It can be abandoned until it is sealed;
    after that it stays `pending`, even across job restarts, until it is finished.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._finished = Folder(spark, f"{path}/finished")
        self._staged = Folder(spark, f"{path}/staged")

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage the rows of a new change, overwriting the previous ones, and read them back."""
        return store(df, self._staged.path)

    def seal(self, name: str | None = None, **metadata: Any) -> None:
        """Mark the staged rows as complete. `name` identifies the change for `has_finished`."""
        self._staged.write_note(
            "_change", {"name": name or uuid.uuid4().hex, **metadata}
        )

    def pending(self) -> dict[str, Any] | None:
        """Return the name and metadata of the sealed but unfinished change, if any."""
        if not self._staged.has("_change"):
            return None
        change = self._staged.read_note("_change")
        return None if self.has_finished(change["name"]) else change

    def rows(self, schema: StructType | None = None) -> DataFrame:
        """Read the staged rows."""
        return self.spark.read.load(self._staged.path, format="parquet", schema=schema)

    def finish(self, change: dict[str, Any]) -> None:
        """Write the commit marker recording that a pending change has been applied."""
        self._finished.write_note(change["name"])

    def has_finished(self, name: str) -> bool:
        """Return whether the named change has been applied."""
        return self._finished.has(name)
