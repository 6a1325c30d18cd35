-- The first 50 positions of each run's list for each community.
SELECT id, subreddit, title, selftext, score, num_comments, stickied, permalink, created_utc, run_id, fetched_at, fetch_seq, listing_rank FROM listings WHERE listing_rank <= 50
