WITH levels AS (
    SELECT 'county' AS column_name, county AS level, count(*) AS uses FROM {facilities} GROUP BY county
    UNION ALL
    SELECT 'zip', zip, count(*) FROM {facilities} GROUP BY zip
    UNION ALL
    SELECT unnest(['county', 'zip']), NULL, 0
),
swept AS (SELECT *, unnest([2, 5, 10, 25, 50, 100, 500]) AS min_count FROM levels)
SELECT
    column_name,
    min_count,
    count(level) FILTER (uses >= min_count) AS levels_kept,
    count(level) FILTER (uses < min_count) AS levels_bucketed,
    sum(if(level IS NOT NULL AND uses >= min_count, uses, 0))::BIGINT AS facilities_kept,
    sum(if(level IS NOT NULL AND uses < min_count, uses, 0))::BIGINT AS facilities_bucketed,
    sum(if(level IS NULL, uses, 0))::BIGINT AS facilities_null
FROM swept
GROUP BY ALL
