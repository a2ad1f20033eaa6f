WITH measures AS (
    SELECT subject_id,
           unnest(['RunningMiles', 'RunningMinutes', 'RunningMetersAscended']) AS measure,
           EndDate,
           unnest([RunningMiles, RunningMinutes, RunningMetersAscended]) AS value
    FROM daily_summary
)
SELECT *, lag(value) OVER by_date AS previous_best, lag(EndDate) OVER by_date AS previous_date
FROM measures m
WHERE value > 0 AND NOT EXISTS (
    SELECT 1 FROM measures e
    WHERE e.subject_id = m.subject_id AND e.measure = m.measure
      AND e.EndDate < m.EndDate AND round(e.value, 6) >= round(m.value, 6)
)
WINDOW by_date AS (PARTITION BY subject_id, measure ORDER BY EndDate)
