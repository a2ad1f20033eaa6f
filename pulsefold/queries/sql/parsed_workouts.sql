WITH picked AS (
    SELECT *,
           [s FOR s IN statistics IF s.type = 'HKQuantityTypeIdentifierDistanceWalkingRunning'][-1]
               AS distance_entry,
           [m FOR m IN metadata IF m.key = 'HKElevationAscended'][-1] AS elevation_entry
    FROM raw_workouts
)
SELECT w.subject_id, w.duration_unit, w.statistics, w.metadata, distance_entry, elevation_entry,
       w.workout_activity_type AS raw_activity, w.duration AS raw_duration,
       w.start_date AS raw_start, w.end_date AS raw_end,
       t.number AS exact_duration, d.number AS exact_distance, a.number AS exact_ascent,
       if(contains(elevation_entry.value, ' '),
          substr(elevation_entry.value, instr(elevation_entry.value, ' ') + 1), NULL) AS ascent_unit,
       s.instant AS started_at, e.instant AS ended_at,
       s.instant IS NOT NULL AND e.instant IS NOT NULL AS timed,
       substr(w.workout_activity_type, 22) AS workout_activity_type,
       try_cast(round_even(t.number, 0) AS BIGINT) AS duration,
       round_even(d.number * 10, 0) / 10 AS distance_walking_running,
       distance_entry.unit AS distance_walking_running_unit,
       round_even(coalesce(round_even(a.number * 10, 0) / 10, 0) / 100 * 10, 0) / 10
           AS elevation_ascended,
       if(ascent_unit = 'cm', 'm', ascent_unit) AS elevation_ascended_unit,
       s.clock AS start_datetime, e.clock AS end_datetime,
       s.clock::DATE AS start_date, e.clock::DATE AS end_date
FROM picked w
LEFT JOIN written_times s ON s.text = w.start_date
LEFT JOIN written_times e ON e.text = w.end_date
LEFT JOIN written_numbers t ON t.text = w.duration
LEFT JOIN written_numbers d ON d.text = distance_entry.sum
LEFT JOIN written_numbers a ON a.text = split_part(elevation_entry.value, ' ', 1)
-- Keeps later filters on both times from turning the joins above into a product.
OFFSET 0
