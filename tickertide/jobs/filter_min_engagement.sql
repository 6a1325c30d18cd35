-- Listing rows with engagement of at least 0.
SELECT * FROM (SELECT id, subreddit, title, selftext, score, num_comments, stickied, permalink, created_utc, run_id, fetched_at, fetch_seq, listing_rank, coalesce(score, 0) + coalesce(num_comments, 0) AS engagement FROM listings)
WHERE engagement >= 0
