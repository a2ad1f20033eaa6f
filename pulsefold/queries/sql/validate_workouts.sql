SELECT subject_id, raw_activity AS workout_activity_type, raw_duration AS duration,
       raw_start AS start_date, raw_end AS end_date,
       concat_ws(',',
           if(raw_activity IS NULL, 'missing_activity', NULL),
           if(NOT timed, 'bad_time', NULL),
           if(ended_at < started_at, 'ends_before_start', NULL),
           if(exact_duration IS NULL, 'bad_duration', NULL),
           if(distance_entry.sum IS NOT NULL AND exact_distance IS NULL, 'bad_distance', NULL),
           if(elevation_entry IS NOT NULL AND exact_ascent IS NULL, 'bad_elevation', NULL)
       ) AS reasons
FROM parsed_workouts
WHERE reasons != ''
