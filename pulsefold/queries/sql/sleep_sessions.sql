WITH marked AS (
    SELECT *,
           started_at > INTERVAL 1800 SECOND + max(ended_at) OVER (
               PARTITION BY subject_id ORDER BY started_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS opens
    FROM sleep_segments
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY subject_id ORDER BY started_at) AS night
    FROM marked
)
SELECT subject_id, min(started_at) AS session_start, max(ended_at) AS session_end,
       count(*) AS segments, count(*) FILTER (stage = 'Awake') AS awake_segments,
       sum(if(stage = 'Awake', 0, elapsed_seconds))::BIGINT AS asleep_seconds
FROM numbered
GROUP BY subject_id, night
