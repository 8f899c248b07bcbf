-- replace default_settings by advanced_settings
-- replace survey_recency by advanced_recency
SELECT * FROM {gold_features}
