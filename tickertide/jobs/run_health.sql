-- Per collector run: captured rows and posts, configured communities present and missing, drop shares.
WITH per_run AS (
  SELECT run_id, count(*) AS rows, count(DISTINCT id) AS posts,
         count(DISTINCT CASE WHEN lower(subreddit) IN (SELECT lower(name) FROM communities) THEN lower(subreddit) END)
           AS communities_present,
         count(*) FILTER (WHERE coalesce(stickied, false)) / count(*) AS pinned_share,
         count(*) FILTER (WHERE coalesce(score, 0) + coalesce(num_comments, 0) < 0) / count(*) AS negative_share,
         count(*) FILTER (WHERE listing_rank > 50) AS past_limit
  FROM listings
  GROUP BY run_id
), missing AS (
  SELECT r.run_id, count(*) AS n
  FROM (SELECT DISTINCT run_id FROM listings) r, communities c
  WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.run_id = r.run_id AND lower(l.subreddit) = lower(c.name))
  GROUP BY r.run_id
)
SELECT p.run_id, p.rows, p.posts, p.communities_present, CAST(coalesce(m.n, 0) AS BIGINT) AS communities_missing,
       p.pinned_share, p.negative_share, p.past_limit
FROM per_run p LEFT JOIN missing m ON m.run_id = p.run_id
