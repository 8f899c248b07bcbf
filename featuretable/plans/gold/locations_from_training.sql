WITH levels AS (
    SELECT *, count(*) FILTER (is_training) OVER (PARTITION BY location, level) AS uses
    FROM (
        SELECT true AS is_training, ccn, county, zip FROM {earlier_facilities}
        UNION ALL SELECT false, ccn, county, zip FROM {facilities}
    ) UNPIVOT INCLUDE NULLS (level FOR location IN (county, zip))
),
labels AS (
    SELECT *, CASE WHEN level IS NULL THEN 'Unknown' WHEN uses < 50 THEN 'Other' ELSE level END AS label FROM levels
)
SELECT
    ccn,
    max(label) FILTER (location = 'county') AS county,
    max(label) FILTER (location = 'zip') AS zip,
    max(frequency) FILTER (location = 'county') AS county_freq,
    max(frequency) FILTER (location = 'zip') AS zip_freq
FROM (SELECT *, count(*) FILTER (is_training) OVER (PARTITION BY location, label) AS frequency FROM labels)
WHERE NOT is_training
GROUP BY ccn
