WITH texts AS (
    SELECT categories.* EXCLUDE (row_no), city, county, zip
    FROM {categories_to_encode} categories JOIN {facilities} USING (ccn)
)
SELECT
    *,
    list_position([
        'state', 'ownership_type', 'chain_owner', 'in_hospital', 'sprinkler_status', 'resident_and_family_councils',
        'city', 'county', 'zip'
    ], column_name) AS place
FROM texts UNPIVOT (level FOR column_name IN (COLUMNS(* EXCLUDE (ccn))))
