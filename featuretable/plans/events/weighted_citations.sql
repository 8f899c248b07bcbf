-- DuckDB's upper() does not expand a ligature, so that is done by hand.
SELECT
    row_no,
    @ccn(provider_number) AS ccn,
    @date(survey_date) AS survey_date,
    nullif(regexp_extract(upper(replace(@cell(scope_severity_code), 'ﬁ', 'fi')), '[A-L]'), '') AS severity_letter,
    coalesce(pow(2, (ascii(severity_letter) - ascii('A')) // 3), 0) AS severity_weight,
    received_at
FROM {citation_extract}
