-- Every listing row as a raw-table row with its load day.
SELECT id, subreddit, title, coalesce(selftext, '') AS selftext,
       coalesce(score, 0) AS ups, coalesce(num_comments, 0) AS num_comments,
       coalesce(score, 0) + coalesce(num_comments, 0) AS engagement,
       coalesce(created_utc, epoch_us(fetched_at) / 1e6) AS created_utc,
       DATE '1970-01-01' + CAST(floor(epoch_us(fetched_at) / 86400000000) AS INTEGER) AS ingest_date
FROM listings
