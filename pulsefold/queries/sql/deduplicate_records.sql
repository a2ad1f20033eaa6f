SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
       count(*) OVER same AS copies
FROM raw_records
WINDOW same AS (PARTITION BY subject_id, type, unit, value, start_date, end_date)
QUALIFY row_number() OVER (
    same ORDER BY received_at, source_name NULLS LAST, source_version NULLS LAST
) = 1
