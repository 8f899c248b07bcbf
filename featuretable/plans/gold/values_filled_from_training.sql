WITH state_medians AS (
    SELECT state, feature, median(observed) AS state_median FROM {earlier_values_to_fill} GROUP BY ALL
),
overall_medians AS (
    SELECT feature, median(coalesce(observed, state_median)) AS overall_median
    FROM {earlier_values_to_fill} LEFT JOIN state_medians USING (state, feature)
    GROUP BY ALL
)
SELECT
    ccn,
    map_from_entries(list((feature, coalesce(observed, state_median, overall_median)))) AS filled,
    map_from_entries(list((feature, (observed IS NULL)::INT))) AS was_missing
FROM {values_to_fill} LEFT JOIN state_medians USING (state, feature) LEFT JOIN overall_medians USING (feature)
GROUP BY ccn
