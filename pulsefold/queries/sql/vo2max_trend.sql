WITH days AS (
    SELECT subject_id, end_date, avg(value) AS vo2max
    FROM vo2max_series
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT subject_id, count(*) AS days, min(end_date) AS first_date, max(end_date) AS last_date,
       arg_min(vo2max, end_date) AS first_vo2max, arg_max(vo2max, end_date) AS last_vo2max,
       if(count(*) > 1, 30 * regr_slope(vo2max, end_date - DATE '1970-01-01'), NULL)
           AS slope_per_30_days
FROM days
GROUP BY subject_id
