WITH levels AS (
    SELECT DISTINCT column_name, place, level
    FROM {held_levels}
    QUALIFY level > min(level) OVER (PARTITION BY column_name)
),
dictionary AS (
    SELECT
        *,
        (row_number() OVER (ORDER BY place, level) - 1)::INT AS feature_index,
        (count(*) OVER ())::INT AS vector_size
    FROM levels
)
SELECT ccn, column_name, level, feature_index, vector_size FROM {held_levels} JOIN dictionary USING (column_name, level)
