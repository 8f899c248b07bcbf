SELECT
    source,
    received_at::DATE AS received_date,
    count(*) AS row_count,
    count(*) - count(ccn) AS keyless_rows,
    count(*) FILTER (ccn <> provider_number) AS repaired_keys,
    count(measure_value) - count(unsigned) AS unreadable_values,
    count(*) - count(period_end) AS undated_rows,
    count(*) FILTER (period_end > received_at) AS future_rows
FROM {typed_measures}
GROUP BY ALL
