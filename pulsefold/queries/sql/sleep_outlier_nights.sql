WITH quartiles AS (
    SELECT subject_id,
           quantile_cont(TotalSleepHours, 0.25) AS q1, quantile_cont(TotalSleepHours, 0.75) AS q3
    FROM daily_summary
    GROUP BY ALL
)
SELECT subject_id, EndDate, TotalSleepHours,
       round(q1 - 1.5 * (q3 - q1), 6) AS lower_fence,
       round(q3 + 1.5 * (q3 - q1), 6) AS upper_fence,
       if(TotalSleepHours < lower_fence, 'short', 'long') AS side
FROM daily_summary JOIN quartiles USING (subject_id)
WHERE round(TotalSleepHours, 6) NOT BETWEEN lower_fence AND upper_fence
