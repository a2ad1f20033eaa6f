WITH weeks AS (
    SELECT subject_id, WeekEndingDate, count(*) AS days, count(TotalSleepHours) AS sleep_nights,
           avg(TotalSleepHours) AS mean_sleep_hours, avg(TotalCaloriesBurned) AS mean_calories,
           sum(TotalWorkoutMinutes)::BIGINT AS workout_minutes, sum(RunningMiles) AS running_miles,
           sum(Exercised)::BIGINT AS exercise_days
    FROM daily_summary
    GROUP BY ALL
)
SELECT w.*, w.workout_minutes - e.workout_minutes AS minutes_change
FROM weeks w
LEFT JOIN weeks e ON e.subject_id = w.subject_id AND e.WeekEndingDate = w.WeekEndingDate - 7
