SELECT subject_id, end_date, workout_activity_type, coalesce(sum(duration), 0)::BIGINT AS duration
FROM parsed_workouts
WHERE timed AND workout_activity_type IS NOT NULL
GROUP BY ALL
