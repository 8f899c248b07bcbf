SELECT * FROM health_citations
QUALIFY row_no = min(row_no) OVER (PARTITION BY
    @cell(provider_number), @cell(survey_date), @cell(survey_type),
    @cell(deficiency_tag), @cell(scope_severity_code), @cell(deficiency_text))
