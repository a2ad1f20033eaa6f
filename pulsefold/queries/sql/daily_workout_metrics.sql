WITH workouts AS (
    SELECT *, workout_activity_type AS activity, coalesce(duration, 0) AS length
    FROM parsed_workouts
    WHERE timed
)
SELECT subject_id, end_date,
       sum(if(activity = 'TraditionalStrengthTraining', length, 0))::BIGINT AS StrengthTrainingMinutes,
       sum(if(activity = 'Running', length, 0))::BIGINT AS RunningMinutes,
       sum(if(activity = 'HighIntensityIntervalTraining', length, 0))::BIGINT AS HIITMinutes,
       sum(if(activity = 'CoreTraining', length, 0))::BIGINT AS CoreTrainingMinutes,
       sum(length)::BIGINT - StrengthTrainingMinutes - RunningMinutes - HIITMinutes
           - CoreTrainingMinutes AS OtherMinutes,
       round(coalesce(sum(distance_walking_running) FILTER (activity = 'Running'), 0), 6)
           AS RunningMiles,
       round(coalesce(sum(elevation_ascended) FILTER (activity = 'Running'), 0), 6)
           AS RunningMetersAscended,
       StrengthTrainingMinutes + RunningMinutes + HIITMinutes + CoreTrainingMinutes
           AS TotalWorkoutMinutes,
       (TotalWorkoutMinutes > 0)::BIGINT AS Exercised
FROM workouts
GROUP BY subject_id, end_date
