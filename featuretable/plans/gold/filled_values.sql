-- Per facility, maps from each feature to its filled value and to its flag.
WITH by_state AS (
    SELECT
        *,
        coalesce(observed, if(state IS NULL, NULL, median(observed) OVER (PARTITION BY state, feature)))
            AS partly_filled
    FROM {values_to_fill}
),
overall AS (
    SELECT *, coalesce(partly_filled, median(partly_filled) OVER (PARTITION BY feature)) AS value FROM by_state
)
SELECT
    ccn,
    map_from_entries(list((feature, value))) AS filled,
    map_from_entries(list((feature, (observed IS NULL)::INT))) AS was_missing
FROM overall
GROUP BY ccn
