SELECT subject_id, raw_start AS start_date, elevation_entry.value AS elevation FROM parsed_workouts
