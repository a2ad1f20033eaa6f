SELECT subject_id, raw_value, value AS seconds, round_even(value / 3600 * 10, 0) / 10 AS hours
FROM parsed_records
WHERE stage IS NOT NULL
