SELECT
    row_no,
    @ccn(provider_number) AS ccn,
    @date(issued_date) AS issued_date,
    @number(fine_amount) AS fine_amount,
    if(upper(payment_denial) IN ('Y', 'YES', 'TRUE', '1'), 1, 0) AS is_denial,
    received_at
FROM {penalty_extract}
