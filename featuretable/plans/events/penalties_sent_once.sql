SELECT * FROM penalties
QUALIFY row_no = min(row_no) OVER (PARTITION BY
    @cell(provider_number), @cell(issued_date), @cell(penalty_type), @cell(fine_amount), @cell(payment_denial))
