WITH versions AS (
    SELECT true AS is_old, * FROM {earlier_gold_features} UNION ALL SELECT false, * FROM {gold_features}
),
cells AS (
    SELECT is_old, ccn, feature, if(cell.is_text, NULL, try_cast(cell.value AS DOUBLE)) AS number,
        if(cell.is_text, cell.value, NULL) AS text
    FROM (
        SELECT is_old, ccn, struct_pack(
            value := COLUMNS(* EXCLUDE (is_old, ccn))::VARCHAR,
            is_text := typeof(COLUMNS(* EXCLUDE (is_old, ccn))) IN ('VARCHAR', 'TIMESTAMP'))
        FROM versions
    ) UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (is_old, ccn))))
),
pairs AS (
    SELECT
        ccn,
        feature,
        CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_old) THEN 'removed' ELSE 'added' END AS change,
        max(number) FILTER (is_old) AS old_number,
        max(number) FILTER (NOT is_old) AS new_number,
        max(text) FILTER (is_old) AS old_text,
        max(text) FILTER (NOT is_old) AS new_text
    FROM cells
    GROUP BY ccn, feature
)
SELECT pairs.*, coalesce(flags.old_number = 1 AND flags.new_number = 1, false) AS fill_only
FROM pairs LEFT JOIN pairs flags ON flags.ccn = pairs.ccn AND flags.feature = pairs.feature || '_was_missing'
WHERE pairs.old_text IS DISTINCT FROM pairs.new_text
    OR (pairs.old_number IS NULL) != (pairs.new_number IS NULL)
    OR abs(pairs.old_number - pairs.new_number) > 1e-9 * greatest(1, abs(pairs.old_number), abs(pairs.new_number))
