SELECT subject_id, raw_start AS start_date, distance_entry.sum AS distance, distance_entry.unit AS unit
FROM parsed_workouts
