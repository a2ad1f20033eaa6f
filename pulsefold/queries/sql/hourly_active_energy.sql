WITH hours AS (
    SELECT *,
           unnest(generate_series(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR))
               AS hour_start
    FROM parsed_records
    WHERE type = 'ActiveEnergyBurned' AND value IS NOT NULL AND elapsed_seconds BETWEEN 0 AND 86400
), shares AS (
    SELECT *,
           date_diff('second', greatest(started_at, hour_start),
                     least(ended_at, hour_start + INTERVAL 1 HOUR)) AS shared_seconds
    FROM hours
), devices AS (
    SELECT subject_id, hour_start, unit, source_name,
           sum(if(elapsed_seconds = 0, value, value * shared_seconds / elapsed_seconds)) AS measured
    FROM shares
    WHERE shared_seconds > 0 OR elapsed_seconds = 0
    GROUP BY ALL
)
SELECT subject_id, hour_start, unit,
       count(*) AS sources, max(measured) AS energy, sum(measured) AS energy_all_sources
FROM devices
GROUP BY ALL
