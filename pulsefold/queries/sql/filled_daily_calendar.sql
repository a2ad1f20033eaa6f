WITH calendar AS (
    SELECT subject_id,
           unnest(generate_series(min(EndDate), max(EndDate), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM daily_summary
    GROUP BY subject_id
), known AS (
    SELECT subject_id, EndDate, 'sleep' AS series, TotalSleepHours AS value FROM daily_summary
    UNION ALL
    SELECT subject_id, EndDate, 'calories', TotalCaloriesBurned FROM daily_summary
), steps AS (
    SELECT *, lead(EndDate) OVER by_date - EndDate AS span, lead(value) OVER by_date - value AS rise
    FROM known
    WHERE value IS NOT NULL
    WINDOW by_date AS (PARTITION BY subject_id, series ORDER BY EndDate)
), filled AS (
    SELECT subject_id, EndDate + step::INT AS calendar_date,
           max(value + rise * step / span) FILTER (series = 'sleep') AS slept,
           max(value + rise * step / span) FILTER (series = 'calories') AS burned
    FROM (SELECT *, unnest(range(1, span)) AS step FROM steps WHERE span <= 7)
    GROUP BY ALL
)
SELECT c.*, d.EndDate IS NOT NULL AS observed,
       coalesce(TotalSleepHours, slept) AS sleep_hours, slept IS NOT NULL AS sleep_filled,
       coalesce(TotalCaloriesBurned, burned) AS calories, burned IS NOT NULL AS calories_filled
FROM calendar c
LEFT JOIN filled f ON f.subject_id = c.subject_id AND f.calendar_date = c.calendar_date
LEFT JOIN daily_summary d ON d.subject_id = c.subject_id AND d.EndDate = c.calendar_date
