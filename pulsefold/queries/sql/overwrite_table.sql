SELECT * FROM normalize_workouts
