WITH amounts AS (
    SELECT subject_id, end_date,
           if(type = 'ActiveEnergyBurned', 'active_energy', 'basal_energy') AS metric,
           value AS amount, unit, 'kcal' AS base_unit
    FROM parsed_records
    WHERE timed AND type IN ('ActiveEnergyBurned', 'BasalEnergyBurned')
    UNION ALL
    SELECT subject_id, end_date, 'workout_time', exact_duration, duration_unit, 'min'
    FROM parsed_workouts
    WHERE timed
    UNION ALL
    SELECT subject_id, end_date, 'running_distance', exact_distance, distance_entry.unit, 'm'
    FROM parsed_workouts
    WHERE timed AND workout_activity_type = 'Running'
    UNION ALL
    SELECT subject_id, end_date, 'running_ascent', exact_ascent, ascent_unit, 'm'
    FROM parsed_workouts
    WHERE timed AND workout_activity_type = 'Running'
)
SELECT subject_id, end_date, metric, sum(amount * factor) AS total,
       count(factor) AS converted, count(*) - count(factor) AS unconverted
FROM amounts LEFT JOIN unit_factors USING (unit, base_unit)
WHERE amount IS NOT NULL
GROUP BY ALL
