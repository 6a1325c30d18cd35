-- Landing records of every listing row.
SELECT id, subreddit, title, coalesce(selftext, '') AS selftext,
       coalesce(score, 0) AS ups, coalesce(num_comments, 0) AS num_comments,
       coalesce(score, 0) + coalesce(num_comments, 0) AS engagement,
       'https://forum.example' || coalesce(permalink, '') AS permalink,
       coalesce(created_utc, epoch_us(fetched_at) / 1e6) AS created_utc,
       run_id, fetched_at, fetch_seq
FROM listings
