SELECT *, roles['date'] AS issued_date, roles['amount'] AS fine_amount, roles['denial'] AS payment_denial
FROM {conformed_records}
WHERE kind = 'penalties'
