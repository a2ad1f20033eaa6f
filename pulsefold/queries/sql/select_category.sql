SELECT * FROM normalize_records WHERE type = 'RestingHeartRate'
