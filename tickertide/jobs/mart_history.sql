-- Every state of the mart with the load day on which it became known: the whole mart is rebuilt for each load day.
WITH days AS (
  SELECT DISTINCT ingest_date AS day FROM raw_posts
), ranked AS (
  SELECT day, id, engagement, created_utc, coalesce(title, '') || ' ' || coalesce(selftext, '') AS text,
         row_number() OVER (
           PARTITION BY day, id
           ORDER BY created_utc DESC NULLS LAST, engagement DESC NULLS LAST, ups DESC NULLS LAST,
                    num_comments DESC NULLS LAST, coalesce(title, '') DESC, coalesce(selftext, '') DESC,
                    subreddit DESC NULLS LAST) AS rn
  FROM days JOIN raw_posts ON ingest_date <= day
), occurrences AS (
  SELECT day, engagement,
         DATE '1970-01-01' + CAST(floor(CAST(round(created_utc) AS BIGINT) / 86400) AS INTEGER) AS date,
         CASE WHEN regexp_matches(lower(text), '\b(bullish|buy|rally|mooning)\b') THEN 1.0
              WHEN regexp_matches(lower(text), '\b(bearish|sell|crash|panic)\b') THEN -1.0
              ELSE 0.0 END AS score,
         unnest(regexp_extract_all(upper(replace(text, 'ß', 'ss')), '\b[A-Z]{1,5}\b')) AS ticker
  FROM ranked
  WHERE rn = 1
), marts AS (
  SELECT day, ticker, date, count(*) AS mentions, avg(CAST(score AS DOUBLE)) AS avg_sentiment,
         CAST(sum(engagement) AS BIGINT) AS total_engagement
  FROM occurrences
  GROUP BY day, ticker, date
), states AS (
  SELECT k.ticker, k.date, days.day, coalesce(m.mentions, 0) AS mentions, m.avg_sentiment, m.total_engagement
  FROM (SELECT DISTINCT ticker, date FROM marts) k CROSS JOIN days
  LEFT JOIN marts m ON m.ticker = k.ticker AND m.date IS NOT DISTINCT FROM k.date AND m.day = days.day
), compared AS (
  SELECT *, lag(mentions, 1, 0) OVER w AS old_mentions, lag(avg_sentiment) OVER w AS old_sentiment,
         lag(total_engagement) OVER w AS old_engagement
  FROM states
  WINDOW w AS (PARTITION BY ticker, date ORDER BY day)
)
SELECT ticker, date, day AS known_from, mentions, avg_sentiment, total_engagement
FROM compared
WHERE mentions <> old_mentions OR avg_sentiment IS DISTINCT FROM old_sentiment
   OR total_engagement IS DISTINCT FROM old_engagement
