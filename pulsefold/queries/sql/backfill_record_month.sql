SELECT date_trunc('month', end_date)::DATE AS month_start, type,
       count(*) AS record_count, count(DISTINCT subject_id) AS subjects,
       sum(value::DECIMAL(38, 10))::DOUBLE AS total
FROM parsed_records
WHERE timed
  AND (received_at < TIMESTAMPTZ '2024-12-15 00:00:00+00' OR month_start = DATE '2024-12-01')
GROUP BY ALL
