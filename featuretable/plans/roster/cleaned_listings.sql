-- Every listing, typed and cleaned. stated_state is the state before validation.
WITH cleaned AS (
    SELECT
        row_no,
        @ccn(provider_number) AS ccn,
        @cell(provider_number) AS provider_number,
        @text(provider_name) AS provider_name,
        @text(legal_business_name) AS legal_business_name,
        @text(parent_organization_name) AS parent_organization_name,
        @text(address) AS address,
        @text(city) AS city,
        @text(county) AS county,
        @text(state) AS state,
        @text(zip) AS zip,
        @text(ownership_type) AS ownership_type,
        @text(chain_owner) AS chain_owner,
        @text(in_hospital) AS in_hospital,
        @text(sprinkler_status) AS sprinkler_status,
        @text(resident_and_family_councils) AS resident_and_family_councils,
        @number(number_of_certified_beds) AS number_of_certified_beds,
        @number(average_number_of_residents_per_day) AS average_number_of_residents_per_day,
        @number(overall_rating) AS overall_rating,
        @number(staffing_rating) AS staffing_rating,
        @number(rn_staffing_rating) AS rn_staffing_rating,
        @number(qm_rating) AS qm_rating,
        received_at
    FROM {roster_extract}, {unfoldings}
)
SELECT cleaned.* REPLACE (codes.state AS state), cleaned.state AS stated_state
FROM cleaned LEFT JOIN state_codes codes ON codes.state = upper(cleaned.state)
