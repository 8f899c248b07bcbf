SELECT ccn, row_no, provider_name, state, number_of_certified_beds, overall_rating, listings
FROM {clean_roster} JOIN (SELECT ccn, count(*) AS listings FROM {cleaned_listings} GROUP BY ccn) USING (ccn)
