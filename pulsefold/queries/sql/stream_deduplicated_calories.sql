WITH energy AS (
    SELECT DISTINCT subject_id, raw_type, raw_unit, raw_value, raw_start, raw_end,
           type, end_date, coalesce(value, 0)::DECIMAL(38, 10) AS amount
    FROM parsed_records
    WHERE timed AND type IN ('ActiveEnergyBurned', 'BasalEnergyBurned')
)
SELECT subject_id, end_date, count(*) AS records,
       round_even((sum(amount) FILTER (type = 'ActiveEnergyBurned'))::DOUBLE, 0) AS active_calories,
       round_even((sum(amount) FILTER (type = 'BasalEnergyBurned'))::DOUBLE, 0) AS basal_calories,
       active_calories + basal_calories AS total_calories
FROM energy
GROUP BY subject_id, end_date
