WITH entries AS (
    SELECT workout, subject_id, workout_activity_type,
           unnest(statistics) AS entry, generate_subscripts(statistics, 1) AS place
    FROM (SELECT *, row_number() OVER () AS workout FROM parsed_workouts WHERE timed)
), last_entries AS (
    SELECT * FROM entries
    WHERE entry.type IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY workout, entry.type)
)
SELECT subject_id, workout_activity_type, entry.type AS statistic_type, entry.unit AS unit,
       count(*) AS workouts, count(number) AS measured, sum(number) AS total, max(number) AS maximum
FROM last_entries LEFT JOIN written_numbers ON text = entry.sum
GROUP BY ALL
