WITH RECURSIVE intervals AS (
    SELECT subject_id, started_at, ended_at, count(*) AS copies,
           date_diff('second', started_at, ended_at) AS length,
           row_number() OVER (ORDER BY subject_id, started_at, ended_at) AS id
    FROM parsed_workouts
    WHERE ended_at > started_at
    GROUP BY subject_id, started_at, ended_at
), links AS (
    SELECT a.id, b.id AS other
    FROM intervals a JOIN intervals b USING (subject_id)
    WHERE 2 * date_diff('second', greatest(a.started_at, b.started_at), least(a.ended_at, b.ended_at))
          >= greatest(a.length, b.length)
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.id, l.other FROM reachable r JOIN links l ON l.id = r.other
), labels AS (
    SELECT id, min(other) AS label FROM reachable GROUP BY id
)
SELECT subject_id, started_at, ended_at, copies,
       count(*) OVER whole AS group_size,
       min(started_at) OVER whole AS group_started_at,
       max(ended_at) OVER whole AS group_ended_at,
       row_number() OVER (whole ORDER BY length DESC, started_at) = 1 AS is_primary
FROM intervals JOIN labels USING (id)
WINDOW whole AS (PARTITION BY label)
