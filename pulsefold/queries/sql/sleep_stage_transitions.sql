WITH segments AS (
    SELECT DISTINCT subject_id, source_name, stage, started_at, ended_at
    FROM sleep_segments
    WHERE stage != 'AsleepUnspecified'
), pairs AS (
    SELECT subject_id, stage AS from_stage, lead(stage) OVER by_time AS to_stage
    FROM segments
    WINDOW by_time AS (PARTITION BY subject_id, source_name ORDER BY started_at, ended_at, stage)
    QUALIFY date_diff('second', ended_at, lead(started_at) OVER by_time) BETWEEN 0 AND 300
)
SELECT subject_id, from_stage, to_stage, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY subject_id, from_stage) AS share
FROM pairs
GROUP BY subject_id, from_stage, to_stage
