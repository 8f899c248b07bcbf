SELECT
    *,
    kind AS source,
    roles['measure_id'] AS measure_id,
    roles['value'] AS measure_value,
    roles['period_start'] AS period_start,
    roles['period_end'] AS period_end
FROM {conformed_records}
WHERE kind IN ('claims', 'mds')
