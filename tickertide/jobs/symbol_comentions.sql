-- Pairs of listed symbols that posts name together.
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
), named AS (
  SELECT DISTINCT n, ticker
  FROM (SELECT n, unnest(regexp_extract_all(upper(replace(text, 'ß', 'ss')), '\b[A-Z]{1,5}\b')) AS ticker
        FROM (SELECT row_number() OVER () AS n, text FROM latest))
  WHERE ticker IN (SELECT symbol FROM symbols)
), each AS (
  SELECT ticker, count(*) AS posts FROM named GROUP BY ticker
), pairs AS (
  SELECT a.ticker AS symbol_a, b.ticker AS symbol_b, count(*) AS posts
  FROM named a JOIN named b ON a.n = b.n AND a.ticker < b.ticker
  GROUP BY a.ticker, b.ticker
)
SELECT symbol_a, symbol_b, p.posts, a.posts AS posts_a, b.posts AS posts_b,
       CAST(p.posts AS DOUBLE) * (SELECT count(*) FROM latest) / (CAST(a.posts AS DOUBLE) * b.posts) AS lift
FROM pairs p JOIN each a ON a.ticker = symbol_a JOIN each b ON b.ticker = symbol_b
