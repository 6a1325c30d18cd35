-- Latest sighting per id over raw rows as stored.
SELECT id, subreddit, title, selftext, ups, num_comments, engagement, created_utc FROM (
  SELECT *, row_number() OVER (
           PARTITION BY id
           ORDER BY created_utc DESC NULLS LAST, engagement DESC NULLS LAST, ups DESC NULLS LAST,
                    num_comments DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST,
                    subreddit DESC NULLS LAST) AS rn
  FROM raw_posts
) WHERE rn = 1
