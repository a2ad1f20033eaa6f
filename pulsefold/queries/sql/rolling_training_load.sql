SELECT d.subject_id, d.EndDate,
       (sum(e.TotalWorkoutMinutes) FILTER (d.EndDate - e.EndDate < 7))::BIGINT AS minutes_7d,
       sum(e.TotalWorkoutMinutes)::BIGINT AS minutes_28d,
       count(*) AS observed_days_28d,
       4 * minutes_7d / nullif(minutes_28d, 0) AS load_ratio,
       avg(e.TotalSleepHours) FILTER (d.EndDate - e.EndDate < 7) AS sleep_hours_7d
FROM daily_summary d
JOIN daily_summary e ON e.subject_id = d.subject_id AND d.EndDate - e.EndDate BETWEEN 0 AND 27
GROUP BY d.subject_id, d.EndDate
