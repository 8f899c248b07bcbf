SELECT * FROM provider_info
