SELECT * FROM workout_heart_rate WHERE readings > 0
