WITH segments AS (
    SELECT *,
           (epoch(start_datetime) + epoch(end_datetime)) / 2 - 4 * 3600 - epoch(end_date) AS middle
    FROM parsed_records
    WHERE stage LIKE 'Asleep%' AND elapsed_seconds BETWEEN 1 AND 86399
), nights AS (
    SELECT subject_id, isodow(end_date) >= 6 AS weekend,
           sum(middle * elapsed_seconds) / sum(elapsed_seconds) / 60 AS midpoint
    FROM segments
    GROUP BY subject_id, end_date
)
SELECT subject_id, count(*) AS nights,
       avg(midpoint) AS mean_midpoint_minutes, stddev_samp(midpoint) AS stddev_midpoint_minutes,
       avg(midpoint) FILTER (weekend) - avg(midpoint) FILTER (NOT weekend) AS weekend_delay_minutes
FROM nights
GROUP BY subject_id
