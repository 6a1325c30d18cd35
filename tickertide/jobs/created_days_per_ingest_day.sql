-- Raw rows per (load day, rounded creation day).
SELECT ingest_date,
       DATE '1970-01-01' + CAST(floor(CAST(round(created_utc) AS BIGINT) / 86400) AS INTEGER) AS created_date,
       count(*) AS rows
FROM raw_posts GROUP BY 1, 2
