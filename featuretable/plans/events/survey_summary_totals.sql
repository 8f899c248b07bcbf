SELECT
    @ccn(provider_number) AS ccn,
    coalesce(sum(@number(deficiency_count)), 0) AS deficiency_count,
    coalesce(sum(@number(complaint_count)), 0) AS complaint_count,
    coalesce(sum(@number(revisit_count)), 0) AS revisit_count
FROM survey_summary
WHERE ccn IS NOT NULL
GROUP BY ccn
