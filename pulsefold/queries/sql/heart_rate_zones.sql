WITH workouts AS (
    SELECT DISTINCT subject_id, workout_activity_type, started_at, ended_at,
           (220 - year(started_at) + year(birth_date))::INT AS predicted_max_bpm
    FROM parsed_workouts
    LEFT JOIN subjects USING (subject_id)
    WHERE ended_at > started_at
), held AS (
    SELECT w.*,
           1 + len([p FOR p IN [60, 70, 80, 90] IF bpm >= predicted_max_bpm * p / 100]) AS zone,
           if(bpm IS NULL OR predicted_max_bpm IS NULL, 0,
              date_diff('second', greatest(taken_at, started_at), least(held_until, ended_at))) AS length
    FROM workouts w
    LEFT JOIN heart_beats b
        ON b.subject_id = w.subject_id AND taken_at < ended_at AND held_until > started_at
)
SELECT subject_id, workout_activity_type, started_at, ended_at, predicted_max_bpm,
       sum(if(zone = 1, length, 0))::BIGINT AS zone1_seconds,
       sum(if(zone = 2, length, 0))::BIGINT AS zone2_seconds,
       sum(if(zone = 3, length, 0))::BIGINT AS zone3_seconds,
       sum(if(zone = 4, length, 0))::BIGINT AS zone4_seconds,
       sum(if(zone = 5, length, 0))::BIGINT AS zone5_seconds,
       (date_diff('second', started_at, ended_at) - sum(length))::BIGINT AS unzoned_seconds
FROM held
GROUP BY 1, 2, 3, 4, 5
