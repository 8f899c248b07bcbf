-- The key cell of every row of the eight keyed extracts.
WITH keys(table_name, provider_number) AS (
    SELECT 'provider_info', provider_number FROM provider_info
    UNION ALL SELECT 'penalties', provider_number FROM penalties
    UNION ALL SELECT 'survey_dates', provider_number FROM survey_dates
    UNION ALL SELECT 'survey_summary', provider_number FROM survey_summary
    UNION ALL SELECT 'health_citations', provider_number FROM health_citations
    UNION ALL SELECT 'vbp_performance', provider_number FROM vbp_performance
    UNION ALL SELECT 'qm_claims', provider_number FROM qm_claims
    UNION ALL SELECT 'qm_mds', provider_number FROM qm_mds
)
SELECT table_name, @cell(provider_number) AS provider_number, @ccn(keys.provider_number) AS ccn FROM keys
