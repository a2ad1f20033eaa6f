SELECT subject_id, EndDate,
       row_number() OVER (ORDER BY subject_id, EndDate) AS line_number,
       row_number() OVER (PARTITION BY subject_id ORDER BY EndDate) AS day_number,
       TotalSleepHours, TotalCaloriesBurned, TotalWorkoutMinutes
FROM daily_summary
