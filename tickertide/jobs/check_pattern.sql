-- Manifest lines that are not exactly 1 to 12 characters of 0-9 and a-z.
SELECT ingest_date, hour, line FROM manifests WHERE NOT regexp_full_match(line, '[0-9a-z]{1,12}')
