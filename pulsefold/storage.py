"""Shared storage for intermediate results and the small metadata files used to resume jobs."""

import json
import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="pulsefold-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if it does not exist."""
    if Folder(spark, path).has():
        return spark.read.schema(schema).parquet(path)
    return spark.range(1).to(schema).limit(0)


class Folder:
    """A folder on any Hadoop-compatible file system, with helpers for JSON metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The folder's fully qualified path, including the scheme, as Spark formats it."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def entries(self, name: str = ".") -> dict[str, int]:
        """Map a subfolder's entry names to their sizes, excluding metadata and hidden files."""
        statuses = self._files.listStatus(self._child(name)) if self.has(name) else []
        sizes = {entry.getPath().getName(): entry.getLen() for entry in statuses}
        return {entry: size for entry, size in sizes.items() if entry[0] not in "._"}

    def has(self, name: str = ".") -> bool:
        """Check whether the entry `name` exists; defaults to the folder itself."""
        return self._files.exists(self._child(name))

    def holds_finished_write(self, name: str = ".") -> bool:
        """Check whether Spark has committed a write to the subfolder `name`."""
        return self.has(f"{name}/_SUCCESS")

    def move(self, name: str, new_name: str) -> None:
        """Atomically rename an entry. The target must not already exist."""
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._child(name), target):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")

    def write_note(self, name: str, content: Any = None) -> None:
        """Atomically create an immutable JSON metadata file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name))
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def read_note(self, name: str) -> Any:
        """Read and parse an existing JSON metadata file."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
