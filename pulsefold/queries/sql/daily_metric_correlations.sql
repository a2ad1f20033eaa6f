WITH metrics AS (
    SELECT subject_id, EndDate, unnest(range(5)) AS place,
           unnest(['TotalWorkoutMinutes', 'ActiveCaloriesBurned', 'AvgRestingHeartRateBPM',
                   'TotalSleepHours', 'TotalSleepHoursNextNight']) AS name,
           round(unnest([TotalWorkoutMinutes, ActiveCaloriesBurned, AvgRestingHeartRateBPM,
                         TotalSleepHours, TotalSleepHoursNextNight]), 6) AS value
    FROM daily_summary
)
SELECT subject_id, a.name AS metric_a, b.name AS metric_b, count(a.value + b.value) AS days,
       if(days >= 3 AND isfinite(corr(a.value, b.value)), corr(a.value, b.value), NULL) AS correlation
FROM metrics a JOIN metrics b USING (subject_id, EndDate)
WHERE a.place < b.place
GROUP BY subject_id, a.name, b.name
