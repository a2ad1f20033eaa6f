SELECT subject_id, end_date, ActiveCaloriesBurned, BasalCaloriesBurned
FROM record_days
WHERE NOT personal
