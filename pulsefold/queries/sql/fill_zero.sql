SELECT * REPLACE (coalesce(distance_walking_running, 0) AS distance_walking_running)
FROM conform_to_schema
