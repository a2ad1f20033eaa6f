SELECT subject_id, date_trunc('month', end_date)::DATE AS month_start, count(*) AS runs,
       sum(exact_distance * d.factor) / 1000 AS kilometers,
       sum(exact_duration * t.factor) AS minutes,
       sum(exact_duration * t.factor) / kilometers AS minutes_per_kilometer
FROM parsed_workouts
JOIN unit_factors t ON t.unit = duration_unit AND t.base_unit = 'min'
JOIN unit_factors d ON d.unit = distance_entry.unit AND d.base_unit = 'm'
WHERE timed AND workout_activity_type = 'Running' AND exact_duration > 0 AND exact_distance > 0
GROUP BY subject_id, month_start
