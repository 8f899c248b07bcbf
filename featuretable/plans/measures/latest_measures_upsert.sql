SELECT ccn, measure_id, value, period_end, source, row_no, rows_seen
FROM {winning_measures}
JOIN (SELECT ccn, measure_id, count(*) AS rows_seen FROM {typed_measures} GROUP BY ALL) USING (ccn, measure_id)
