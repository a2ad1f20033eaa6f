SELECT subject_id, end_date, StrengthTrainingMinutes, RunningMinutes, HIITMinutes, CoreTrainingMinutes
FROM daily_workout_metrics
