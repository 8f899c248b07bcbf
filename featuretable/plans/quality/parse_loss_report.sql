-- The uncounted row keeps the columns of an empty table in the report.
WITH cells(table_name, column_name, raw, counted) AS (
    SELECT 'provider_info', column_name, raw, counted
    FROM (SELECT *, 1 AS counted FROM provider_info UNION ALL BY NAME SELECT 0 AS counted)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('number_of|rating')))
    UNION ALL
    SELECT 'penalties', column_name, raw, counted
    FROM (SELECT *, 1 AS counted FROM penalties UNION ALL BY NAME SELECT 0 AS counted)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (issued_date, fine_amount))
    UNION ALL
    SELECT 'survey_dates', column_name, raw, counted
    FROM (SELECT *, 1 AS counted FROM survey_dates UNION ALL BY NAME SELECT 0 AS counted)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('_date$')))
    UNION ALL
    SELECT 'survey_summary', column_name, raw, counted
    FROM (SELECT *, 1 AS counted FROM survey_summary UNION ALL BY NAME SELECT 0 AS counted)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('_date$|_count$')))
    UNION ALL
    SELECT 'health_citations', column_name, raw, counted
    FROM (SELECT *, 1 AS counted FROM health_citations UNION ALL BY NAME SELECT 0 AS counted)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (survey_date))
    UNION ALL
    SELECT 'vbp_performance', column_name, raw, counted
    FROM (SELECT *, 1 AS counted FROM vbp_performance UNION ALL BY NAME SELECT 0 AS counted)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (performance_score, incentive_multiplier))
    UNION ALL
    SELECT 'qm_claims', column_name, raw, counted
    FROM (SELECT *, 1 AS counted FROM qm_claims UNION ALL BY NAME SELECT 0 AS counted)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (measure_value, period_start, period_end))
    UNION ALL
    SELECT 'qm_mds', column_name, raw, counted
    FROM (SELECT *, 1 AS counted FROM qm_mds UNION ALL BY NAME SELECT 0 AS counted)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (measure_value, period_start, period_end))
    UNION ALL
    SELECT 'state_us_averages', column_name, raw, counted
    FROM (SELECT *, 1 AS counted FROM state_us_averages UNION ALL BY NAME SELECT 0 AS counted)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (state_mean, state_std, us_mean, us_std))
),
outcomes AS (
    SELECT
        *,
        if(regexp_matches(column_name, '_date$|^period_'), 'date', 'number') AS kind,
        CASE WHEN @cell(raw) IS NULL THEN 'missing'
             WHEN if(kind = 'date', @date(raw) IS NULL, @number(raw) IS NULL) THEN 'unreadable'
             ELSE 'parsed' END AS outcome
    FROM (SELECT table_name, column_name, raw, sum(counted) AS uses FROM cells GROUP BY ALL)
)
SELECT
    table_name,
    column_name,
    kind,
    sum(if(outcome = 'missing', uses, 0))::BIGINT AS missing,
    sum(if(outcome = 'parsed', uses, 0))::BIGINT AS parsed,
    sum(if(outcome = 'unreadable', uses, 0))::BIGINT AS unreadable,
    first(raw ORDER BY uses DESC, raw) FILTER (outcome = 'unreadable') AS top_unreadable
FROM outcomes
GROUP BY ALL
