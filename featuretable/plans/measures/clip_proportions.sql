SELECT
    source,
    row_no,
    ccn,
    measure_id,
    unsigned AS value,
    coalesce(unsigned < 0 OR unsigned > 1, false) AS out_of_range,
    CASE WHEN bounds_confirmed AND unsigned < 0 THEN 0
         WHEN bounds_confirmed AND unsigned > 1 THEN 1 ELSE unsigned END AS clipped_value
FROM {typed_measures} JOIN measure_dictionary USING (measure_id)
WHERE unit = 'proportion'
