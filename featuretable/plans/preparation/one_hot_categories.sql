WITH held AS (
    SELECT ccn, name, level
    FROM {categories_to_encode} UNPIVOT (
        level FOR name IN (
            state, ownership_type, chain_owner, in_hospital, sprinkler_status, resident_and_family_councils
        )
    )
),
features AS (
    SELECT DISTINCT name || '_' || level AS feature FROM held QUALIFY level > min(level) OVER (PARTITION BY name)
),
cells AS (SELECT ccn, unnest((SELECT list(feature) FROM features)) AS feature FROM {categories_to_encode})
SELECT cells.*, (held.ccn IS NOT NULL)::INT AS value
FROM cells LEFT JOIN held ON held.ccn = cells.ccn AND name || '_' || level = feature
