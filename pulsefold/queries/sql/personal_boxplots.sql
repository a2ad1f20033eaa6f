WITH days AS (
    SELECT * FROM personal_daily_summary LEFT JOIN subjects USING (subject_id)
), entries AS (
    SELECT subject_id, 'sleep' AS report, WeekEndingDate::VARCHAR AS label, TotalSleepHours AS value
    FROM days
    WHERE WeekEndingDate > coalesce(weeks_after, DATE '2024-11-17')
    UNION ALL
    SELECT subject_id, 'regimen', if(EndDate < coalesce(regimen_cutoff, DATE '2024-12-31'), 'A', 'B'),
           StrengthTrainingMinutes
    FROM days
    WHERE StrengthTrainingMinutes > 0
    UNION ALL
    SELECT subject_id, 'regimen', unnest(['A', 'B']), NULL FROM days
)
SELECT subject_id, report, label, count(value) AS days,
       min(value) AS Min,
       quantile_cont(value, 0.25) AS Q1,
       quantile_cont(value, 0.5) AS Median,
       quantile_cont(value, 0.75) AS Q3,
       max(value) AS Max
FROM entries
GROUP BY ALL
