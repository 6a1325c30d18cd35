-- Listing rows with engagement = score + num_comments, nulls as 0.
SELECT id, subreddit, title, selftext, score, num_comments, stickied, permalink, created_utc, run_id, fetched_at, fetch_seq, listing_rank, coalesce(score, 0) + coalesce(num_comments, 0) AS engagement FROM listings
