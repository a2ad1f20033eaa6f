SELECT subject_id, Weekday, count(*) AS days,
       avg(TotalSleepHours) AS mean_sleep_hours, avg(TotalCaloriesBurned) AS mean_calories,
       avg(TotalWorkoutMinutes) AS mean_workout_minutes, avg(Exercised) AS exercise_share
FROM daily_summary
GROUP BY Weekday, ROLLUP (subject_id)
