WITH uses AS (
    SELECT ccn, count(*) AS ccn_rows, count(DISTINCT provider_number) AS ccn_spellings, min(row_no) AS first_row_no
    FROM {cleaned_listings}
    GROUP BY ccn
),
candidates AS (
    SELECT *, unnest(['no_key', 'not_six_digits', 'repeated']) AS problem
    FROM {cleaned_listings} LEFT JOIN uses USING (ccn)
)
SELECT
    row_no, problem, provider_number, ccn, ccn_rows, ccn_spellings,
    row_no IS NOT DISTINCT FROM first_row_no AS is_kept
FROM candidates
WHERE CASE problem
    WHEN 'no_key' THEN ccn IS NULL
    WHEN 'not_six_digits' THEN ccn <> provider_number
    ELSE ccn_rows > 1
END
