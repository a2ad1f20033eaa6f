SELECT * FROM daily_summary ORDER BY subject_id, EndDate
