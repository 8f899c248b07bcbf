WITH labelled AS (
    SELECT
        ccn,
        CASE WHEN county IS NULL THEN 'Unknown'
             WHEN count(*) OVER (PARTITION BY county) < rare_cutoff THEN 'Other' ELSE county END AS county,
        CASE WHEN zip IS NULL THEN 'Unknown'
             WHEN count(*) OVER (PARTITION BY zip) < rare_cutoff THEN 'Other' ELSE zip END AS zip
    FROM {facilities}, {default_settings}
)
SELECT *, count(*) OVER (PARTITION BY county) AS county_freq, count(*) OVER (PARTITION BY zip) AS zip_freq
FROM labelled
