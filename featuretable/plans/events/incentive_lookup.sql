SELECT row_no, @ccn(provider_number) AS ccn, @number(incentive_multiplier) AS vbp_incentive_multiplier
FROM {incentive_extract}
QUALIFY row_number() OVER (PARTITION BY ccn ORDER BY row_no) = 1
