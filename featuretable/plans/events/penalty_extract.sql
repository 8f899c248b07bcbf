SELECT * FROM penalties
