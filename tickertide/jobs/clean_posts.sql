-- Raw rows with the id renamed and missing text as ''.
SELECT id AS reddit_id, subreddit, coalesce(title, '') AS title, coalesce(selftext, '') AS selftext,
       ups, num_comments, engagement, created_utc
FROM raw_posts
