SELECT
    row_no,
    provider_number,
    named['provider_name'] AS provider_name,
    named['legal_business_name'] AS legal_business_name,
    named['parent_organization_name'] AS parent_organization_name,
    named['address'] AS address,
    named['city'] AS city,
    named['county'] AS county,
    named['state'] AS state,
    named['zip'] AS zip,
    named['ownership_type'] AS ownership_type,
    named['chain_owner'] AS chain_owner,
    named['in_hospital'] AS in_hospital,
    named['sprinkler_status'] AS sprinkler_status,
    named['resident_and_family_councils'] AS resident_and_family_councils,
    named['number_of_certified_beds'] AS number_of_certified_beds,
    named['average_number_of_residents_per_day'] AS average_number_of_residents_per_day,
    named['overall_rating'] AS overall_rating,
    named['staffing_rating'] AS staffing_rating,
    named['rn_staffing_rating'] AS rn_staffing_rating,
    named['qm_rating'] AS qm_rating,
    received_at
FROM {conformed_records}
WHERE kind = 'roster'
