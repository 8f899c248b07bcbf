WITH measures AS (
    SELECT
        *,
        first('qm_' || source) OVER latest AS kept_table,
        first(row_no) OVER latest AS kept_row_no,
        row_number() OVER latest > 1 AS is_superseded
    FROM {typed_measures}
    WINDOW latest AS (PARTITION BY ccn, measure_id ORDER BY period_end DESC NULLS LAST, source DESC, row_no DESC)
),
delivered AS (
    SELECT
        table_name,
        row_no,
        @ccn(provider_number) AS ccn,
        table_name AS kept_table,
        min(row_no) OVER (PARTITION BY table_name, ccn) AS kept_row_no,
        row_no > kept_row_no AS is_superseded,
        lacks_value
    FROM (
        SELECT 'provider_info' AS table_name, row_no, provider_number, false AS lacks_value FROM provider_info
        UNION ALL
        SELECT 'vbp_performance', row_no, provider_number, @number(incentive_multiplier) IS NULL FROM vbp_performance
    )
    UNION ALL BY NAME
    SELECT 'penalties' AS table_name, row_no, ccn, issued_date AS event_date FROM {typed_penalties}
    UNION ALL BY NAME
    SELECT 'health_citations' AS table_name, row_no, ccn, survey_date AS event_date FROM {weighted_citations}
    UNION ALL BY NAME
    SELECT
        'survey_dates' AS table_name,
        ccn,
        surveyed < max(surveyed) OVER (PARTITION BY ccn) AS is_superseded,
        surveyed IS NULL AS lacks_value
    FROM {health_surveys}
    UNION ALL BY NAME
    SELECT
        'qm_' || source AS table_name, row_no, ccn, kept_table, kept_row_no, is_superseded,
        measure_id IS NULL AS lacks_measure,
        measures.value IS NULL AS lacks_value,
        qm_z_state IS NULL AND qm_z_us IS NULL AS lacks_benchmark
    FROM measures LEFT JOIN {measure_zscores_benchmark} USING (ccn, measure_id)
),
judged AS (
    SELECT
        *,
        CASE
            WHEN ccn IS NULL THEN 'no_key'
            WHEN ccn NOT IN (SELECT ccn FROM {facilities}) THEN 'no_facility'
            WHEN event_date < TIMESTAMP '2022-10-16' THEN 'outside_window'
            WHEN lacks_measure THEN 'no_measure'
            WHEN is_superseded THEN 'superseded'
            WHEN lacks_value THEN 'no_value'
            WHEN lacks_benchmark THEN 'no_benchmark'
            ELSE 'used'
        END AS outcome
    FROM delivered
)
SELECT
    table_name, row_no, ccn, outcome,
    if(outcome = 'superseded', kept_table, NULL) AS kept_table,
    if(outcome = 'superseded', kept_row_no, NULL) AS kept_row_no
FROM judged
