-- The added row of nulls keeps every feature listed when there are no facilities.
SELECT ccn, feature, value
FROM (
    SELECT ccn, COLUMNS('number_of|rating|36mo|denial|days_since|per_100|multiplier|domain_z')::DOUBLE
    FROM (FROM {assemble_features} UNION ALL BY NAME SELECT '' AS ccn)
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (ccn))))
