-- Test results of the three models built from raw posts; stg_tickers is skipped when stg_posts fails.
WITH stg_posts AS (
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
), stg_tickers AS (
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
), latest AS (
  SELECT id AS reddit_id, engagement, title || ' ' || selftext AS text,
         DATE '1970-01-01' + CAST(floor(CAST(round(created_utc) AS BIGINT) / 86400) AS INTEGER) AS created_date
  FROM ranked
  WHERE rn = 1
), labelled AS (
  SELECT reddit_id, created_date, engagement,
         CASE WHEN regexp_matches(lower(text), '\b(bullish|buy|rally|mooning)\b') THEN 'POSITIVE'
              WHEN regexp_matches(lower(text), '\b(bearish|sell|crash|panic)\b') THEN 'NEGATIVE'
              ELSE 'NEUTRAL' END AS sentiment_label,
         regexp_extract_all(upper(replace(text, 'ß', 'ss')), '\b[A-Z]{1,5}\b') AS tickers
  FROM latest
)
SELECT reddit_id, created_date, unnest(tickers) AS ticker, engagement, sentiment_label,
       CAST(CASE sentiment_label WHEN 'POSITIVE' THEN 1.0 WHEN 'NEGATIVE' THEN -1.0 ELSE 0.0 END AS DOUBLE)
         AS sentiment_score
FROM labelled
), posts_tests AS (
  SELECT 'stg_posts' AS model, 'not_null' AS test, 'reddit_id' AS column_name,
         CAST(count(*) FILTER (WHERE reddit_id IS NULL) AS BIGINT) AS failures FROM stg_posts
  UNION ALL
  SELECT 'stg_posts', 'unique', 'reddit_id', CAST(count(*) AS BIGINT) FROM (
    SELECT reddit_id FROM stg_posts WHERE reddit_id IS NOT NULL GROUP BY reddit_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'stg_posts', 'not_null', 'created_ts', CAST(count(*) FILTER (WHERE created_ts IS NULL) AS BIGINT) FROM stg_posts
  UNION ALL
  SELECT 'stg_posts', 'not_null', 'created_date', CAST(count(*) FILTER (WHERE created_date IS NULL) AS BIGINT) FROM stg_posts
), gate AS (
  SELECT max(failures) = 0 AS ok FROM posts_tests
), ticker_tests AS (
  SELECT 'stg_tickers' AS model, 'not_null' AS test, 'ticker' AS column_name,
         CAST(count(*) FILTER (WHERE ticker IS NULL) AS BIGINT) AS failures FROM stg_tickers
  UNION ALL
  SELECT 'stg_tickers', 'pattern', 'ticker',
         CAST(count(*) FILTER (WHERE ticker IS NOT NULL AND NOT regexp_full_match(ticker, '[A-Z]{1,5}')) AS BIGINT) FROM stg_tickers
  UNION ALL
  SELECT 'stg_tickers', 'accepted_values', 'sentiment_label', CAST(count(DISTINCT sentiment_label) AS BIGINT)
  FROM stg_tickers WHERE sentiment_label NOT IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL')
)
SELECT model, test, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM posts_tests
UNION ALL
SELECT model, test, column_name,
       CASE WHEN (SELECT ok FROM gate) THEN failures END AS failures,
       CASE WHEN NOT (SELECT ok FROM gate) THEN 'skipped' WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM ticker_tests
