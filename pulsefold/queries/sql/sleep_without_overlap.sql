WITH asleep AS (
    SELECT * FROM sleep_segments WHERE stage != 'Awake'
), edges AS (
    SELECT subject_id, end_date, unnest([started_at, ended_at]) AS moment, unnest([1, -1]) AS step
    FROM asleep
), stretches AS (
    SELECT subject_id, end_date, sum(step) OVER by_time AS depth,
           date_diff('second', moment, lead(moment) OVER by_time) AS length
    FROM edges
    WINDOW by_time AS (PARTITION BY subject_id, end_date ORDER BY moment)
), covered AS (
    SELECT subject_id, end_date, sum(length)::BIGINT AS covered_seconds
    FROM stretches
    WHERE depth > 0
    GROUP BY ALL
)
SELECT subject_id, end_date, sum(elapsed_seconds)::BIGINT AS summed_seconds, covered_seconds,
       count(DISTINCT source_name) AS sources
FROM asleep JOIN covered USING (subject_id, end_date)
GROUP BY ALL
