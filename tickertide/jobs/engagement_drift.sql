-- Largest gap between the cumulative shares of a load day's values and those of the 14 days before.
WITH vals AS (
  SELECT ingest_date, 'ups' AS column_name, ups AS v FROM raw_posts
  UNION ALL SELECT ingest_date, 'num_comments', num_comments FROM raw_posts
  UNION ALL SELECT ingest_date, 'engagement', engagement FROM raw_posts
), sides AS (
  SELECT d.ingest_date, x.column_name, x.v,
         count(*) FILTER (WHERE x.ingest_date = d.ingest_date) AS own,
         count(*) FILTER (WHERE x.ingest_date < d.ingest_date) AS before
  FROM (SELECT DISTINCT ingest_date FROM raw_posts) d
  JOIN vals x ON x.ingest_date BETWEEN d.ingest_date - 14 AND d.ingest_date
  WHERE x.v IS NOT NULL
  GROUP BY d.ingest_date, x.column_name, x.v
), shares AS (
  SELECT ingest_date, column_name, own, before,
         sum(own) OVER up / nullif(CAST(sum(own) OVER whole AS DOUBLE), 0) AS own_share,
         sum(before) OVER up / nullif(CAST(sum(before) OVER whole AS DOUBLE), 0) AS before_share
  FROM sides
  WINDOW whole AS (PARTITION BY ingest_date, column_name), up AS (PARTITION BY ingest_date, column_name ORDER BY v)
)
SELECT ingest_date, column_name, CAST(coalesce(sum(own), 0) AS BIGINT) AS day_values,
       CAST(coalesce(sum(before), 0) AS BIGINT) AS baseline_values, max(abs(own_share - before_share)) AS distance
FROM (SELECT DISTINCT ingest_date, column_name FROM vals)
LEFT JOIN shares USING (ingest_date, column_name)
GROUP BY ingest_date, column_name
