SELECT row_no, provider_name, legal_business_name, parent_organization_name, address, city FROM {cleaned_listings}
