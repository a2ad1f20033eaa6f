SELECT subject_id,
       min(StrengthTrainingMinutes::DOUBLE) AS Min,
       quantile_cont(StrengthTrainingMinutes::DOUBLE, 0.25) AS Q1,
       quantile_cont(StrengthTrainingMinutes::DOUBLE, 0.5) AS Median,
       quantile_cont(StrengthTrainingMinutes::DOUBLE, 0.75) AS Q3,
       max(StrengthTrainingMinutes::DOUBLE) AS Max
FROM regimen_days
GROUP BY ALL
