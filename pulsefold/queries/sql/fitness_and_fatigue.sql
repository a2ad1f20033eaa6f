SELECT d.subject_id, d.EndDate, d.TotalWorkoutMinutes AS load_minutes,
       sum(e.TotalWorkoutMinutes / 42 * pow(41 / 42, d.EndDate - e.EndDate)) AS fitness,
       sum(e.TotalWorkoutMinutes / 7 * pow(6 / 7, d.EndDate - e.EndDate)) AS fatigue
FROM daily_summary d
JOIN daily_summary e ON e.subject_id = d.subject_id AND e.EndDate <= d.EndDate
GROUP BY ALL
