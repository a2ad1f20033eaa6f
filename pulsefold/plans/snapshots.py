"""Change detection and record history across a subject's full exports.

A subject's *snapshots* are their readable exports, ordered by `modified_at` and then `path`. Two
records are considered equal if all seven string fields match.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, expr, lead, row_number

from pulsefold.operators.runs import consecutive_runs
from pulsefold.sources.exports import extract_exports, is_export, readable


def number_snapshots(extracted: DataFrame) -> DataFrame:
    """Return readable exports with a 1-based `snapshot` number, the subject's total `snapshots`,
    and the next snapshot's modification time as `superseded`.
    """
    subject_window = Window.partitionBy("subject_id")
    snapshot_window = subject_window.orderBy("modified_at", "path")
    return readable(extracted).withColumns(
        {
            "snapshot": row_number().over(snapshot_window),
            "superseded": lead("modified_at").over(snapshot_window),
            "snapshots": count("*").over(subject_window),
        }
    )


def extract_latest_snapshots(files: DataFrame, num_snapshots: int) -> DataFrame:
    """Extract at least the latest `num_snapshots` snapshots for each subject with that many.

    The newest exports are passed to `extract_exports` first. The lookback doubles on each
    iteration, but only for subjects who still have too few snapshots due to corrupt exports.
    """
    subject_window = Window.partitionBy("subject_id")
    recency_rank = row_number().over(
        subject_window.orderBy(desc("modified_at"), desc("path"))
    )
    ranked_exports = files.filter(is_export(col("path"))).select(
        "subject_id",
        "path",
        recency_rank.alias("age"),
        count("*").over(subject_window).alias("exports"),
    )
    ranked_exports = ranked_exports.filter(col("exports") >= num_snapshots)
    extracted = extract_exports(
        files, ranked_exports.filter(col("age") <= num_snapshots).select("path")
    )
    lookback = num_snapshots
    while True:
        completed_subjects = (
            readable(extracted)
            .groupBy("subject_id")
            .count()
            .filter(col("count") >= num_snapshots)
        )
        older_exports = ranked_exports.filter(
            col("age").between(lookback + 1, 2 * lookback)
        )
        pending_paths = older_exports.join(
            completed_subjects, "subject_id", "left_anti"
        ).select("path")
        if pending_paths.isEmpty():
            return extracted
        extracted = extracted.unionByName(extract_exports(files, pending_paths))
        lookback = 2 * lookback


def export_snapshot_diff(files: DataFrame) -> DataFrame:
    """Return records whose occurrence count differs between each subject's last two snapshots."""
    extracted = extract_latest_snapshots(files, 2)
    latest_snapshots = number_snapshots(extracted).filter(
        "snapshots >= 2 AND snapshot >= snapshots - 1"
    )
    return (
        extracted.join(
            latest_snapshots.selectExpr("path", "snapshot = snapshots AS is_newer"),
            "path",
        )
        .filter("record IS NOT NULL")
        .groupBy("subject_id", "record")
        .agg(
            expr("count_if(NOT is_newer) AS old_count"),
            expr("count_if(is_newer) AS new_count"),
        )
        .filter("old_count != new_count")
        .selectExpr(
            "subject_id",
            "record.*",
            "old_count",
            "new_count",
            "if(new_count > old_count, 'added', 'removed') AS change_type",
        )
    )


def record_history(files: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one validity interval per record and consecutive snapshot run."""
    extracted = extract_exports(files.filter(is_export(col("path"))))
    snapshots = number_snapshots(extracted).select("path", "snapshot", "superseded")
    snapshot_records = (
        extracted.join(snapshots, "path")
        .filter("record IS NOT NULL")
        .select("subject_id", "record", "snapshot", "modified_at", "superseded")
        .distinct()
    )
    validity_aggs = {
        "first_snapshot": "min(snapshot)",
        "last_snapshot": "max(snapshot)",
        "valid_from": "min(modified_at)",
        "valid_to": "max_by(superseded, snapshot)",
    }
    return (
        consecutive_runs(snapshot_records, ["subject_id", "record"], col("snapshot"))
        .agg(
            *(
                expr(f"{aggregate} AS {name}")
                for name, aggregate in validity_aggs.items()
            )
        )
        .select("subject_id", "record.*", *validity_aggs)
    )
