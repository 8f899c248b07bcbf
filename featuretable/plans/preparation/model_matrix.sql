-- replace values_to_test by gold_values_to_test
-- replace categories_to_encode by gold_inliers
SELECT
    ccn,
    feature,
    if(min(value) OVER w = max(value) OVER w, 0, (value - avg(value) OVER w) / stddev_pop(value) OVER w) AS value
FROM {gold_numbers} JOIN {inliers} USING (ccn)
WINDOW w AS (PARTITION BY feature)
UNION ALL
SELECT * FROM {one_hot_categories}
