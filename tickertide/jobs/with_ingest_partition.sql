-- UTC landing day and two-digit hour of each captured row.
SELECT run_id, fetch_seq, id, fetched_at,
       DATE '1970-01-01' + CAST(floor(epoch_us(fetched_at) / 86400000000) AS INTEGER) AS ingest_date,
       lpad(CAST(CAST(floor(epoch_us(fetched_at) / 3600000000) AS BIGINT) % 24 AS VARCHAR), 2, '0') AS hour
FROM listings
