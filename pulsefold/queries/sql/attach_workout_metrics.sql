SELECT subject_id, end_date,
       coalesce(StrengthTrainingMinutes, 0) AS StrengthTrainingMinutes,
       coalesce(RunningMinutes, 0) AS RunningMinutes,
       coalesce(HIITMinutes, 0) AS HIITMinutes,
       coalesce(CoreTrainingMinutes, 0) AS CoreTrainingMinutes,
       coalesce(RunningMiles, 0) AS RunningMiles,
       coalesce(RunningMetersAscended, 0) AS RunningMetersAscended
FROM date_spine LEFT JOIN daily_workout_metrics USING (subject_id, end_date)
