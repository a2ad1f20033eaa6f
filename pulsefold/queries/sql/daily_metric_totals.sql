SELECT subject_id, end_date, type, unit,
       count(*) AS record_count, count(value) AS value_count,
       coalesce(sum(value::DECIMAL(38, 10)), 0)::DOUBLE AS total,
       avg(value) AS mean, min(value) AS minimum, max(value) AS maximum
FROM parsed_records
WHERE timed AND type IS NOT NULL
GROUP BY ALL
