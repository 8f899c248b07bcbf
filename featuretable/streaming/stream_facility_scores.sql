SELECT *
FROM (SELECT ccn, count(*) AS measure_count, max(period_end) AS latest_period_end FROM {winning_measures} GROUP BY ccn)
JOIN {facility_scores_benchmark} USING (ccn)
