SELECT *, roles['multiplier'] AS incentive_multiplier
FROM {conformed_records}
WHERE kind = 'vbp' AND map_contains(roles, 'multiplier')
