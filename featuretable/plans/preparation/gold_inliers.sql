SELECT * FROM {gold_features} JOIN {inliers} USING (ccn)
