WITH regimens AS (
    SELECT subject_id, Regimen, count(*) AS n, avg(StrengthTrainingMinutes) AS mean,
           var_samp(StrengthTrainingMinutes) AS spread
    FROM regimen_days
    GROUP BY ALL
)
SELECT subject_id, a.n AS days_a, b.n AS days_b, a.mean AS mean_a, b.mean AS mean_b,
       (b.mean - a.mean) / nullif(sqrt(a.spread / a.n + b.spread / b.n), 0) AS t_statistic
FROM regimens a JOIN regimens b USING (subject_id)
WHERE a.Regimen = 'A' AND b.Regimen = 'B'
