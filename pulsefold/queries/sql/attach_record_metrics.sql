SELECT subject_id, end_date, avg(value) FILTER (type = 'VO2Max') AS vo2max
FROM parsed_records
WHERE timed
GROUP BY ALL
