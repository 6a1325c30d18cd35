-- Every landing line with its folder.
SELECT ingest_date, hour, line FROM landing_lines
