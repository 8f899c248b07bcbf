WITH titled AS (
    SELECT
        row_no,
        state,
        @title(ownership_type) AS ownership_type,
        @title(chain_owner) AS chain_owner,
        @title(in_hospital) AS in_hospital,
        @title(sprinkler_status) AS sprinkler_status,
        @title(resident_and_family_councils) AS resident_and_family_councils
    FROM {cleaned_listings}
)
SELECT * REPLACE (
    CASE
        WHEN ownership_type IN ('Government - Federal', 'Government - State', 'Government - County') THEN 'Government'
        WHEN ownership_type = 'For Profit' THEN 'For-Profit'
        WHEN ownership_type = 'Non Profit' THEN 'Non-Profit'
        ELSE ownership_type
    END AS ownership_type
)
FROM titled
