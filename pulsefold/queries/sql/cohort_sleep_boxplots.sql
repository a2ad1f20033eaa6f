SELECT WeekEndingDate, sex, (year(birth_date) // 10 * 10)::INT AS birth_decade,
       count(*) AS nights, count(DISTINCT subject_id) AS subjects,
       min(TotalSleepHours) AS Min,
       quantile_cont(TotalSleepHours, 0.25) AS Q1,
       quantile_cont(TotalSleepHours, 0.5) AS Median,
       quantile_cont(TotalSleepHours, 0.75) AS Q3,
       max(TotalSleepHours) AS Max
FROM daily_summary LEFT JOIN subjects USING (subject_id)
WHERE TotalSleepHours IS NOT NULL AND WeekEndingDate > DATE '2024-11-17'
GROUP BY ALL
