WITH arrivals AS (
    SELECT date_trunc('second', make_timestamp(epoch_us(received_at))) AS received,
           if(timed, date_diff('second', ended_at, received), NULL) AS delay
    FROM parsed_records
)
SELECT received::DATE AS received_date, count(*) AS record_count,
       count(*) - count(delay) AS untimed_rows,
       count(*) FILTER (delay > 172800) AS late_rows, max(delay) AS max_delay_seconds
FROM arrivals
GROUP BY ALL
