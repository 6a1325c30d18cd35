-- Staged posts: the latest sighting per id (null ids one group), creation time rounded half away from zero.
WITH posts AS (
  SELECT id, subreddit, coalesce(title, '') AS title, coalesce(selftext, '') AS selftext,
         ups, num_comments, engagement, created_utc
  FROM raw_posts
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY id
           ORDER BY created_utc DESC NULLS LAST, engagement DESC NULLS LAST, ups DESC NULLS LAST,
                    num_comments DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST,
                    subreddit DESC NULLS LAST) AS rn
  FROM posts
)
SELECT id AS reddit_id, subreddit, title, selftext, ups, num_comments, engagement,
       make_timestamp(CAST(round(created_utc) AS BIGINT) * 1000000) AS created_ts,
       DATE '1970-01-01' + CAST(floor(CAST(round(created_utc) AS BIGINT) / 86400) AS INTEGER) AS created_date
FROM ranked
WHERE rn = 1
