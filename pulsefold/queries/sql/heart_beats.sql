-- One positive heart rate per subject and instant, and until when it holds.
SELECT subject_id, started_at AS taken_at, max(value) AS bpm,
       least(
           lead(started_at) OVER (PARTITION BY subject_id ORDER BY started_at),
           started_at + INTERVAL 600 SECONDS
       ) AS held_until
FROM parsed_records
WHERE timed AND type = 'HeartRate' AND value > 0
GROUP BY subject_id, started_at
