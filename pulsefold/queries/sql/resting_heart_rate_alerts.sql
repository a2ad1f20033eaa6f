WITH days AS (
    SELECT subject_id, end_date, avg(value) AS resting_bpm
    FROM parsed_records
    WHERE timed AND type = 'RestingHeartRate' AND value IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, median(e.resting_bpm) AS baseline_bpm, count(*) AS baseline_days
FROM days d
JOIN days e ON e.subject_id = d.subject_id AND d.end_date - e.end_date BETWEEN 1 AND 28
GROUP BY d.subject_id, d.end_date, d.resting_bpm
HAVING baseline_days >= 7 AND round(d.resting_bpm - baseline_bpm, 6) >= 7
