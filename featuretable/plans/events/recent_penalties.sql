SELECT row_no, ccn, issued_date, fine_amount, is_denial, @days_ago(issued_date) AS days_ago
FROM {typed_penalties}, {default_settings}
WHERE issued_date IS NULL OR issued_date >= window_start
