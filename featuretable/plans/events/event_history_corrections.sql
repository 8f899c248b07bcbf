-- replace penalty_extract by penalties_sent_once
-- replace citation_extract by citations_sent_once
SELECT * FROM {event_history_store}
