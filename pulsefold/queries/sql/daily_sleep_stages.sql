WITH nights AS (
    SELECT subject_id, end_date,
           round_even(sum(value) FILTER (stage = 'InBed') / 3600 * 10, 0) / 10 AS in_bed_hours,
           round_even(sum(value) FILTER (stage = 'Awake') / 3600 * 10, 0) / 10 AS awake_hours,
           round_even(sum(value) FILTER (stage = 'AsleepCore') / 3600 * 10, 0) / 10 AS core_hours,
           round_even(sum(value) FILTER (stage = 'AsleepDeep') / 3600 * 10, 0) / 10 AS deep_hours,
           round_even(sum(value) FILTER (stage = 'AsleepREM') / 3600 * 10, 0) / 10 AS rem_hours,
           round_even(sum(value) FILTER (stage = 'AsleepUnspecified') / 3600 * 10, 0) / 10
               AS unspecified_hours,
           core_hours + deep_hours + rem_hours AS total_hours
    FROM parsed_records
    WHERE timed AND stage IS NOT NULL
    GROUP BY subject_id, end_date
)
SELECT n.*, later.total_hours AS next_night_total_hours
FROM nights n
LEFT JOIN nights later ON later.subject_id = n.subject_id AND later.end_date = n.end_date + 1
