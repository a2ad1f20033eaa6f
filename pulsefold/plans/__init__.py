"""Analyses implemented as DataFrame transformations.

Parameter names indicate the expected input:

- `raw_records`, `raw_workouts`: unparsed text rows, as ingested.
- `records`, `workouts`: typed rows. The normalized tables are sufficient.
- `parsed_records`, `parsed_workouts`: typed rows that retain their absolute timestamps and source
  columns, as returned by `parse_records` and `parse_workouts`.
- `daily`: the output of `daily_summary`.

Per-subject windows only run over data whose row count is bounded by the time range, such as daily
rows. Finer-grained data is first aggregated or partitioned by time, so that one very active
subject cannot overload a task.
"""
