SELECT subject_id, EndDate, StrengthTrainingMinutes,
       if(EndDate < DATE '2024-12-31', 'A', 'B') AS Regimen
FROM daily_summary
WHERE StrengthTrainingMinutes > 0
