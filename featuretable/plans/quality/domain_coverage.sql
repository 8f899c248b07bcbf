SELECT
    table_name,
    count(keys.table_name) AS row_count,
    count(keys.table_name) - count(keys.ccn) AS keyless_rows,
    count(keys.ccn) - count(listed.ccn) AS orphan_rows,
    count(DISTINCT keys.ccn) - count(DISTINCT listed.ccn) AS orphan_keys,
    count(DISTINCT listed.ccn) AS facilities_covered,
    (SELECT count(*) FROM {facilities}) - count(DISTINCT listed.ccn) AS facilities_missing
FROM unnest([
    'penalties', 'survey_dates', 'survey_summary', 'health_citations', 'vbp_performance', 'qm_claims', 'qm_mds'
]) extracts(table_name)
LEFT JOIN {typed_keys} keys USING (table_name)
LEFT JOIN {facilities} listed ON listed.ccn = keys.ccn
GROUP BY table_name
