-- The daily table, once with the default settings and once with personal ones.
SELECT personal, subject_id, end_date AS EndDate, dayname(end_date) AS Weekday,
       CoreSleepHours, DeepSleepHours, REMSleepHours,
       CoreSleepHours + DeepSleepHours + REMSleepHours AS TotalSleepHours,
       lead(CoreSleepHours) OVER by_date AS CoreSleepHoursNextNight,
       lead(DeepSleepHours) OVER by_date AS DeepSleepHoursNextNight,
       lead(REMSleepHours) OVER by_date AS REMSleepHoursNextNight,
       lead(TotalSleepHours) OVER by_date AS TotalSleepHoursNextNight,
       if(personal, resting_mean, resting_sum) AS AvgRestingHeartRateBPM,
       ActiveCaloriesBurned, BasalCaloriesBurned,
       ActiveCaloriesBurned + BasalCaloriesBurned AS TotalCaloriesBurned,
       coalesce(w.StrengthTrainingMinutes, 0) AS StrengthTrainingMinutes,
       coalesce(w.RunningMinutes, 0) AS RunningMinutes,
       coalesce(w.RunningMiles, 0) AS RunningMiles,
       coalesce(w.RunningMetersAscended, 0) AS RunningMetersAscended,
       coalesce(w.HIITMinutes, 0) AS HIITMinutes,
       coalesce(w.CoreTrainingMinutes, 0) AS CoreTrainingMinutes,
       coalesce(w.TotalWorkoutMinutes, 0) AS TotalWorkoutMinutes,
       end_date + (7 - isodow(end_date))::INT AS WeekEndingDate,
       if(w.StrengthTrainingMinutes > 0, 1, 0)::BIGINT AS StrengthTrained,
       if(w.RunningMinutes > 0, 1, 0)::BIGINT AS Ran,
       if(w.HIITMinutes > 0, 1, 0)::BIGINT AS HIITTrained,
       if(w.CoreTrainingMinutes > 0, 1, 0)::BIGINT AS CoreTrained,
       coalesce(w.Exercised, 0) AS Exercised
FROM record_days
LEFT JOIN daily_workout_metrics w USING (subject_id, end_date)
LEFT JOIN subjects USING (subject_id)
WHERE end_date >= coalesce(if(personal, min_date, NULL), DATE '2024-01-01')
WINDOW by_date AS (PARTITION BY personal, subject_id ORDER BY end_date)
