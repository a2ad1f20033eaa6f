SELECT subject_id, WeekEndingDate,
       min(TotalSleepHours) AS Min,
       quantile_cont(TotalSleepHours, 0.25) AS Q1,
       quantile_cont(TotalSleepHours, 0.5) AS Median,
       quantile_cont(TotalSleepHours, 0.75) AS Q3,
       max(TotalSleepHours) AS Max
FROM daily_summary
GROUP BY ALL
