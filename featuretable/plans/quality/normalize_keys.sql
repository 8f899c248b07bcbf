SELECT provider_number, ccn, count(*) AS row_count, provider_number IS NOT DISTINCT FROM ccn AS is_canonical
FROM {typed_keys}
WHERE provider_number IS NOT NULL
GROUP BY provider_number, ccn
