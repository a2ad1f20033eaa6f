SELECT raw_type AS type, raw_unit AS unit,
       count(*) AS record_count,
       count(DISTINCT subject_id) AS subjects,
       count(DISTINCT source_name) AS sources,
       count(*) FILTER (raw_value IS NULL) AS null_values,
       count(number) AS numeric_values,
       count(*) FILTER (raw_value IS NOT NULL AND number IS NULL) AS text_values,
       count(*) FILTER (NOT timed) AS untimed_rows,
       min(end_date) FILTER (timed) AS first_date,
       max(end_date) FILTER (timed) AS last_date
FROM parsed_records
GROUP BY raw_type, raw_unit
