WITH entries AS (
    SELECT workout, subject_id, workout_activity_type, start_datetime,
           unnest(metadata) AS entry, generate_subscripts(metadata, 1) AS place
    FROM (SELECT *, row_number() OVER () AS workout FROM parsed_workouts)
)
SELECT subject_id, workout_activity_type, start_datetime,
       entry.key AS metadata_key, entry.value AS raw_value, number AS amount,
       if(text != entry.value, substr(entry.value, length(text) + 2), NULL) AS unit
FROM entries LEFT JOIN written_numbers ON text = split_part(entry.value, ' ', 1)
WHERE entry.key IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY workout, entry.key)
