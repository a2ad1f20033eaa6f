SELECT subject_id, workout_activity_type,
       if(workout_activity_type = 'TraditionalStrengthTraining', 'StrengthTraining',
          workout_activity_type) AS label
FROM parsed_workouts
