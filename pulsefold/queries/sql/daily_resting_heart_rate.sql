SELECT subject_id, end_date, resting_sum AS AvgRestingHeartRateBPM FROM record_days WHERE NOT personal
