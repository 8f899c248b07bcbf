SELECT * EXCLUDE (received_at, stated_state)
FROM {cleaned_listings}
QUALIFY row_number() OVER (PARTITION BY ccn ORDER BY row_no) = 1
