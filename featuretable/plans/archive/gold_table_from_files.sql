-- replace roster_extract by archived_roster
-- replace penalty_extract by archived_penalties
-- replace citation_extract by archived_citations
-- replace health_surveys by archived_health_surveys
-- replace incentive_extract by archived_incentives
-- replace measure_extract by archived_measures
-- replace facility_scores_benchmark by facility_scores_peer
SELECT * FROM {gold_features}
