-- Every listing row as a landing record with its landing folder.
SELECT id, subreddit, title, coalesce(selftext, '') AS selftext,
       coalesce(score, 0) AS ups, coalesce(num_comments, 0) AS num_comments,
       coalesce(score, 0) + coalesce(num_comments, 0) AS engagement,
       'https://forum.example' || coalesce(permalink, '') AS permalink,
       coalesce(created_utc, epoch_us(fetched_at) / 1e6) AS created_utc,
       DATE '1970-01-01' + CAST(floor(epoch_us(fetched_at) / 86400000000) AS INTEGER) AS ingest_date,
       lpad(CAST(CAST(floor(epoch_us(fetched_at) / 3600000000) AS BIGINT) % 24 AS VARCHAR), 2, '0') AS hour
FROM listings
