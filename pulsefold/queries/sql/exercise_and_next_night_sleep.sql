WITH flags AS (
    SELECT *,
           unnest(['StrengthTrained', 'Ran', 'HIITTrained', 'CoreTrained', 'Exercised']) AS indicator,
           unnest([StrengthTrained, Ran, HIITTrained, CoreTrained, Exercised]) AS flag
    FROM daily_summary d
    SEMI JOIN daily_summary e ON e.subject_id = d.subject_id AND e.EndDate = d.EndDate + 1
), nights AS (
    SELECT subject_id, indicator, flag,
           unnest(['Core', 'Deep', 'REM', 'Total']) AS stage,
           unnest([CoreSleepHoursNextNight, DeepSleepHoursNextNight,
                   REMSleepHoursNextNight, TotalSleepHoursNextNight]) AS slept
    FROM flags
)
SELECT indicator, flag, stage, count(*) AS nights, count(DISTINCT subject_id) AS subjects,
       avg(slept) AS mean_hours, stddev_samp(slept) AS stddev_hours
FROM nights
WHERE slept IS NOT NULL
GROUP BY ALL
