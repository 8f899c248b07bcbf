SELECT ccn, COLUMNS('number_of|rating') FROM {facilities} JOIN {inliers} USING (ccn)
