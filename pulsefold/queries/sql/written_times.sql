-- Every valid time in the input, with its wall clock and its instant.
WITH texts AS (
    SELECT unnest([start_date, end_date]) AS text FROM raw_records
    UNION
    SELECT unnest([start_date, end_date]) FROM raw_workouts
), parts AS (
    SELECT text,
           try_strptime(left(text, 19), '%Y-%m-%d %H:%M:%S') AS clock,
           if(text[21] = '-', -1, 1)
               * (try_cast(text[22:23] AS INT) * 60 + try_cast(text[24:25] AS INT)) AS offset_minutes
    FROM texts
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [+-][01]\d[0-5]\d')
)
SELECT *, clock - to_minutes(offset_minutes) AS instant
FROM parts
WHERE year(clock) > 0 AND abs(offset_minutes) <= 18 * 60
