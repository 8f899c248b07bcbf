-- Every measure row, with its value as reported (unsigned) and as used in scores (value).
SELECT
    source,
    row_no,
    @ccn(provider_number) AS ccn,
    @cell(measure_id) AS measure_id,
    @number(measure_value) AS unsigned,
    if(rows.measure_id IN (FROM {inverse_measures}), -1, 1) AS direction,
    @number(measure_value) * if(rows.measure_id IN (FROM {inverse_measures}), -1, 1) + 0.0::DOUBLE AS value,
    @date(period_start) AS period_start,
    @date(period_end) AS period_end,
    provider_number,
    @cell(measure_value) AS measure_value,
    received_at
FROM {measure_extract} rows
