WITH sightings AS (
    SELECT *, false AS is_later FROM {earlier_held_levels}
    UNION ALL
    SELECT *, true AS is_later FROM {held_levels}
),
seen AS (SELECT column_name, place, level, min(is_later) AS is_later FROM sightings GROUP BY ALL),
levels AS (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY is_later, level) > 1),
dictionary AS (SELECT *, (row_number() OVER (ORDER BY is_later, place, level) - 1)::INT AS feature_index FROM levels)
SELECT ccn, column_name, level, feature_index, if(is_later, 'later', 'training') AS added_by
FROM {held_levels} JOIN dictionary USING (column_name, level)
