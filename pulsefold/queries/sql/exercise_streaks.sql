WITH days AS (
    SELECT *, EndDate - (row_number() OVER (PARTITION BY subject_id ORDER BY EndDate))::INT AS streak
    FROM daily_summary
    WHERE Exercised = 1
)
SELECT subject_id, min(EndDate) AS first_date, max(EndDate) AS last_date, count(*) AS days,
       sum(TotalWorkoutMinutes)::BIGINT AS minutes,
       row_number() OVER (PARTITION BY subject_id ORDER BY count(*) DESC, streak) = 1 AS is_longest
FROM days
GROUP BY subject_id, streak
