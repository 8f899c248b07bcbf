SELECT
    coalesce(state, 'Unknown') AS state,
    feature,
    count(*) AS facilities,
    count(*) - count(observed) AS imputed,
    imputed / facilities AS imputed_share,
    min(filled[feature]) FILTER (observed IS NULL) AS fill_value,
    CASE WHEN fill_value IS NULL THEN NULL
         WHEN count(cells.state) > 0 AND count(observed) > 0 THEN 'state' ELSE 'overall' END AS fill_source
FROM {values_to_fill} cells JOIN {filled_values} USING (ccn)
GROUP BY cells.state, feature
