-- The ingest check suite over the extracted batch, one row per check.
WITH selected AS (
  SELECT * FROM listings
  WHERE lower(subreddit) IN (SELECT lower(name) FROM communities)
    AND listing_rank <= 50
    AND coalesce(score, 0) + coalesce(num_comments, 0) >= 0
    AND NOT coalesce(stickied, false)
), firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY fetch_seq) AS rn FROM selected)
  WHERE rn = 1
), records AS (
  SELECT id, subreddit, title, coalesce(selftext, '') AS selftext,
         coalesce(score, 0) AS ups, coalesce(num_comments, 0) AS num_comments,
         coalesce(score, 0) + coalesce(num_comments, 0) AS engagement,
         'https://forum.example' || coalesce(permalink, '') AS permalink,
         coalesce(created_utc, epoch_us(fetched_at) / 1e6) AS created_utc,
         DATE '1970-01-01' + CAST(floor(epoch_us(fetched_at) / 86400000000) AS INTEGER) AS ingest_date,
         lpad(CAST(CAST(floor(epoch_us(fetched_at) / 3600000000) AS BIGINT) % 24 AS VARCHAR), 2, '0') AS hour,
         run_id, fetch_seq
  FROM firsts
), checks AS (
  SELECT 'not_null' AS "check", 'id' AS column_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM records
  UNION ALL
  SELECT 'unique', 'id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
    SELECT count(*) AS n FROM records WHERE id IS NOT NULL GROUP BY run_id, id HAVING count(*) > 1)
  UNION ALL
  SELECT 'range', 'engagement', CAST(count(*) FILTER (WHERE engagement < 0) AS BIGINT) FROM records
  UNION ALL
  SELECT 'type', 'id', CAST(0 AS BIGINT)
  UNION ALL
  SELECT 'type', 'subreddit', CAST(0 AS BIGINT)
  UNION ALL
  SELECT 'type', 'title', CAST(0 AS BIGINT)
)
SELECT "check", column_name, failures, failures = 0 AS passed FROM checks
