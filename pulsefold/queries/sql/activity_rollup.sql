WITH workouts AS (
    SELECT subject_id, duration, date_trunc('month', end_date)::DATE AS month_start,
           if(workout_activity_type = 'TraditionalStrengthTraining', 'StrengthTraining',
              workout_activity_type) AS activity
    FROM parsed_workouts
    WHERE timed AND workout_activity_type IS NOT NULL
)
SELECT ['month_activity', 'month', 'activity', 'all'][grouping(month_start, activity) + 1]
           AS rollup_level,
       month_start, activity AS workout_activity_type,
       count(*) AS workouts, count(DISTINCT subject_id) AS subjects,
       coalesce(sum(duration), 0)::BIGINT AS minutes, median(duration::DOUBLE) AS median_minutes
FROM workouts
GROUP BY CUBE (month_start, activity)
