-- The first capture (least fetch_seq) of each post within each run.
SELECT id, subreddit, title, selftext, score, num_comments, stickied, permalink, created_utc, run_id, fetched_at, fetch_seq, listing_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY fetch_seq) AS rn FROM listings
) WHERE rn = 1
