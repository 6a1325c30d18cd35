-- Keyword sentiment label and score of each raw row.
SELECT id, ingest_date, label AS sentiment_label,
       CAST(CASE label WHEN 'POSITIVE' THEN 1.0 WHEN 'NEGATIVE' THEN -1.0 ELSE 0.0 END AS DOUBLE) AS sentiment_score
FROM (
  SELECT id, ingest_date,
         CASE WHEN regexp_matches(lower(coalesce(title, '') || ' ' || coalesce(selftext, '')), '\b(bullish|buy|rally|mooning)\b') THEN 'POSITIVE'
              WHEN regexp_matches(lower(coalesce(title, '') || ' ' || coalesce(selftext, '')), '\b(bearish|sell|crash|panic)\b') THEN 'NEGATIVE'
              ELSE 'NEUTRAL' END AS label
  FROM raw_posts
)
