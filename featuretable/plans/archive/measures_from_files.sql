SELECT
    file_id,
    record_no,
    source,
    @ccn(provider_number) AS ccn,
    measure_id,
    @number(measure_value) AS value,
    @date(period_start) AS period_start,
    @date(period_end) AS period_end
FROM {archived_measures}
