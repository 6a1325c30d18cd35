-- Raw rows whose post id is missing.
SELECT * FROM raw_posts WHERE id IS NULL
