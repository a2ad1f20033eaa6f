SELECT subject_id, raw_start AS start_date, elevation_entry.value AS elevation,
       elevation_ascended AS meters
FROM parsed_workouts
