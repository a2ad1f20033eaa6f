WITH workouts AS (
    SELECT DISTINCT subject_id, workout_activity_type, started_at, ended_at
    FROM parsed_workouts
    WHERE ended_at > started_at
), nearby AS (
    SELECT w.*, bpm, date_diff('second', ended_at, taken_at) AS delay
    FROM workouts w
    LEFT JOIN heart_beats b
        ON b.subject_id = w.subject_id AND taken_at BETWEEN started_at AND ended_at + INTERVAL 90 SECONDS
)
SELECT subject_id, workout_activity_type, started_at, ended_at,
       max(bpm) FILTER (delay BETWEEN -300 AND 0) AS peak_bpm,
       first(bpm ORDER BY abs(delay - 60), delay) FILTER (delay >= 30) AS recovery_bpm,
       first(delay ORDER BY abs(delay - 60), delay) FILTER (delay >= 30) AS seconds_after,
       peak_bpm - recovery_bpm AS drop_bpm
FROM nearby
GROUP BY 1, 2, 3, 4
