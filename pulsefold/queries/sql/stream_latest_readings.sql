SELECT subject_id, type, ended_at AS measured_at, value, unit, count(*) OVER same AS readings
FROM parsed_records
WHERE timed AND type IS NOT NULL AND value IS NOT NULL
WINDOW same AS (PARTITION BY subject_id, type)
QUALIFY row_number() OVER (same ORDER BY ended_at DESC, value DESC, unit NULLS LAST) = 1
