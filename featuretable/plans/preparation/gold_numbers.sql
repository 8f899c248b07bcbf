-- Gold's numeric cells with nulls filled by the column's median. Columns without any value are left out.
SELECT ccn, feature, coalesce(observed, median(observed) OVER (PARTITION BY feature)) AS value
FROM (
    SELECT ccn, COLUMNS('number_of|rating|36mo|denial|days_since|per_100|multiplier|domain_z|_freq')::DOUBLE
    FROM {gold_features}
) UNPIVOT INCLUDE NULLS (observed FOR feature IN (COLUMNS(* EXCLUDE (ccn))))
QUALIFY value IS NOT NULL
