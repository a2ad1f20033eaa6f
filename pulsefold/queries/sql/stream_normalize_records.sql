SELECT * FROM normalize_records WHERE elapsed_seconds IS NOT NULL
