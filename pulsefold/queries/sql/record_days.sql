-- The record columns of each day, once with the default settings and once with personal ones.
WITH dated AS (
    SELECT false AS personal, subject_id, end_date, type, stage, value FROM parsed_records WHERE timed
    UNION ALL
    SELECT true, subject_id,
           (end_clock + to_hours(if(stage IS NULL, 0, coalesce(sleep_shift_hours, 4))))::DATE,
           type, stage, value
    FROM parsed_records LEFT JOIN subjects USING (subject_id)
    WHERE timed
), amounts AS (
    SELECT *, coalesce(value, 0)::DECIMAL(38, 10) AS amount FROM dated
)
SELECT personal, subject_id, end_date,
       round_even(sum(value) FILTER (stage = 'AsleepCore') / 3600 * 10, 0) / 10 AS CoreSleepHours,
       round_even(sum(value) FILTER (stage = 'AsleepDeep') / 3600 * 10, 0) / 10 AS DeepSleepHours,
       round_even(sum(value) FILTER (stage = 'AsleepREM') / 3600 * 10, 0) / 10 AS REMSleepHours,
       (sum(amount) FILTER (type = 'RestingHeartRate'))::DOUBLE AS resting_sum,
       avg(value) FILTER (type = 'RestingHeartRate') AS resting_mean,
       round_even((sum(amount) FILTER (type = 'ActiveEnergyBurned'))::DOUBLE, 0)
           AS ActiveCaloriesBurned,
       round_even((sum(amount) FILTER (type = 'BasalEnergyBurned'))::DOUBLE, 0)
           AS BasalCaloriesBurned
FROM amounts
GROUP BY personal, subject_id, end_date
