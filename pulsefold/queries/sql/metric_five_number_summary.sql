SELECT type, unit, count(*) AS readings,
       min(value) AS Min,
       quantile_cont(value, 0.25) AS Q1,
       quantile_cont(value, 0.5) AS Median,
       quantile_cont(value, 0.75) AS Q3,
       max(value) AS Max
FROM parsed_records
WHERE timed AND type IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
