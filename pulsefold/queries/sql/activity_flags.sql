SELECT subject_id, EndDate, COLUMNS('Minutes$'),
       StrengthTrained, Ran, HIITTrained, CoreTrained, Exercised
FROM daily_summary
