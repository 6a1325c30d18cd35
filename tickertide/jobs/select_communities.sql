-- Listing rows whose community is configured, ignoring case.
SELECT id, subreddit, title, selftext, score, num_comments, stickied, permalink, created_utc, run_id, fetched_at, fetch_seq, listing_rank FROM listings
WHERE lower(subreddit) IN (SELECT lower(name) FROM communities)
