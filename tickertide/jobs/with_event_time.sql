-- Rounded creation instant and UTC day of each raw row.
SELECT id, created_utc,
       make_timestamp(CAST(round(created_utc) AS BIGINT) * 1000000) AS created_ts,
       DATE '1970-01-01' + CAST(floor(CAST(round(created_utc) AS BIGINT) / 86400) AS INTEGER) AS created_date
FROM raw_posts
