-- Every text in the input that is a finite decimal number.
WITH texts AS (
    SELECT value AS text FROM raw_records
    UNION SELECT duration FROM raw_workouts
    UNION SELECT unnest(statistics).sum FROM raw_workouts
    UNION SELECT split_part(unnest(metadata).value, ' ', 1) FROM raw_workouts
)
SELECT text, try_cast(text AS DOUBLE) AS number
FROM texts
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(number)
