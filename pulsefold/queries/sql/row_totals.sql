SELECT subject_id, EndDate,
       CoreSleepHours, DeepSleepHours, REMSleepHours, TotalSleepHours,
       ActiveCaloriesBurned, BasalCaloriesBurned, TotalCaloriesBurned,
       StrengthTrainingMinutes, RunningMinutes, HIITMinutes, CoreTrainingMinutes, TotalWorkoutMinutes
FROM daily_summary
