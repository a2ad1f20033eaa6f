WITH staged AS (
    SELECT *,
           nullif(regexp_extract(value, '^HKCategoryValueSleepAnalysis'
               || '(InBed|Awake|AsleepCore|AsleepDeep|AsleepREM|AsleepUnspecified)$', 1), '') AS stage
    FROM raw_records
)
SELECT r.subject_id, r.source_name, r.received_at, r.stage,
       r.type AS raw_type, r.unit AS raw_unit, r.value AS raw_value,
       r.start_date AS raw_start, r.end_date AS raw_end,
       n.number, e.clock AS end_clock, e.offset_minutes,
       s.instant AS started_at, e.instant AS ended_at,
       s.instant IS NOT NULL AND e.instant IS NOT NULL AS timed,
       date_diff('second', s.instant, e.instant) AS elapsed_seconds,
       substr(r.type, 25) AS type,
       if(stage IS NULL, r.unit, 's') AS unit,
       if(stage IS NULL, n.number, (elapsed_seconds % 86400 + 86400) % 86400) AS value,
       s.clock + to_hours(if(stage IS NULL, 0, 4)) AS start_datetime,
       e.clock + to_hours(if(stage IS NULL, 0, 4)) AS end_datetime,
       start_datetime::DATE AS start_date,
       end_datetime::DATE AS end_date
FROM staged r
LEFT JOIN written_times s ON s.text = r.start_date
LEFT JOIN written_times e ON e.text = r.end_date
LEFT JOIN written_numbers n ON n.text = r.value
-- Keeps later filters on both times from turning the joins above into a product.
OFFSET 0
