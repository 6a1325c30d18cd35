-- One row per token occurrence of each raw row with its position.
SELECT id, ingest_date, CAST(pos AS INTEGER) AS pos, tickers[pos] AS ticker
FROM (
  SELECT id, ingest_date,
         regexp_extract_all(upper(replace(coalesce(title, '') || ' ' || coalesce(selftext, ''), 'ß', 'ss')),
                            '\b[A-Z]{1,5}\b') AS tickers
  FROM raw_posts
), LATERAL (SELECT unnest(range(1, len(tickers) + 1)) AS pos)
