WITH workouts AS (
    SELECT DISTINCT subject_id, workout_activity_type, started_at, ended_at
    FROM parsed_workouts
    WHERE timed
), beats AS (
    SELECT subject_id, started_at AS taken_at, value
    FROM parsed_records
    WHERE timed AND type = 'HeartRate'
)
SELECT w.*, count(value) AS readings,
       avg(value) AS mean_bpm, min(value) AS min_bpm, max(value) AS max_bpm
FROM workouts w
LEFT JOIN beats b ON b.subject_id = w.subject_id AND taken_at BETWEEN started_at AND ended_at
GROUP BY ALL
