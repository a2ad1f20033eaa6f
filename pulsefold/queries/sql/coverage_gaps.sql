SELECT subject_id, EndDate + 1 AS gap_start,
       lead(EndDate) OVER (PARTITION BY subject_id ORDER BY EndDate) - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_days
FROM daily_summary
QUALIFY missing_days > 0
