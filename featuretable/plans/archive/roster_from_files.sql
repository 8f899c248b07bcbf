-- replace roster_extract by archived_roster
SELECT * FROM {facilities}
