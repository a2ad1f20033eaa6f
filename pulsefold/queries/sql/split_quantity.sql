SELECT subject_id, raw_start AS start_date, elevation_entry.value AS elevation,
       string_split(elevation, ' ')[1] AS amount, ascent_unit AS unit
FROM parsed_workouts
