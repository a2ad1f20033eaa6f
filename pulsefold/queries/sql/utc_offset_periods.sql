WITH days AS (
    SELECT subject_id, end_clock::DATE AS day, offset_minutes
    FROM parsed_records
    WHERE timed
    GROUP BY subject_id, day, offset_minutes
    QUALIFY row_number() OVER (PARTITION BY subject_id, day ORDER BY count(*) DESC, offset_minutes) = 1
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY subject_id ORDER BY day)
               - row_number() OVER (PARTITION BY subject_id, offset_minutes ORDER BY day) AS run
    FROM days
)
SELECT subject_id, min(day) AS first_date, max(day) AS last_date, count(*) AS observed_days,
       offset_minutes,
       offset_minutes - lag(offset_minutes) OVER (PARTITION BY subject_id ORDER BY min(day))
           AS shift_minutes
FROM numbered
GROUP BY subject_id, offset_minutes, run
