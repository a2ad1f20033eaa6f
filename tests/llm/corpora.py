"""Helpers for building and inspecting small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa qui ré so tü ve wa xi yo zñ".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "st")
]


def prose(draw: random.Random, words: int) -> str:
    """Generate text with the given number of random words."""
    return " ".join(draw.choices(VOCABULARY, k=words))


def make_near_duplicate(draw: random.Random, text: str, num_edits: int) -> str:
    """Return a copy of `text` with `num_edits` words replaced at random."""
    words = text.split(" ")
    for index in draw.sample(range(len(words)), num_edits):
        words[index] = draw.choice(VOCABULARY)
    return " ".join(words)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("clash") for name in names})


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as row tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def sort_rows(rows) -> list[tuple]:
    """Sort rows deterministically using a null-safe key."""
    return sorted(rows, key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
