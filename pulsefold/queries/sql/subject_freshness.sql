WITH records AS (
    SELECT subject_id, make_timestamp(epoch_us(max(received_at))) AS last_record_at
    FROM raw_records
    GROUP BY ALL
), workouts AS (
    SELECT subject_id, make_timestamp(epoch_us(max(received_at))) AS last_workout_at
    FROM raw_workouts
    GROUP BY ALL
)
SELECT subject_id, s.subject_id IS NOT NULL AS registered,
       last_record_at, last_workout_at, modified_at AS last_export_at,
       greatest(last_record_at, last_workout_at, modified_at) AS last_seen_at
FROM subjects s
FULL JOIN records USING (subject_id)
FULL JOIN workouts USING (subject_id)
FULL JOIN latest_exports USING (subject_id)
