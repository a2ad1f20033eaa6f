SELECT subject_id, raw_start AS start_date, raw_duration AS duration,
       round_even(exact_duration, 0) AS whole, round_even(exact_duration * 10, 0) / 10 AS tenths
FROM parsed_workouts
