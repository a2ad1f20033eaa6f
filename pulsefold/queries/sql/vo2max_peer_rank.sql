WITH latest AS (
    SELECT subject_id, sex, (year(birth_date) // 10 * 10)::INT AS birth_decade,
           end_date, value AS vo2max
    FROM vo2max_series LEFT JOIN subjects USING (subject_id)
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY end_date DESC, value DESC) = 1
)
SELECT *, count(*) OVER cohort AS peers,
       rank() OVER (cohort ORDER BY vo2max DESC) AS peer_rank,
       (rank() OVER (cohort ORDER BY vo2max) - 1) / peers AS share_below
FROM latest
WINDOW cohort AS (PARTITION BY sex, birth_decade)
