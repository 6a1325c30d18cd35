-- Per layer and load day: lines, listed ids and raw rows removed with the posts of unconfigured communities, and those kept.
WITH checked AS (
  SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM landing_lines
), parsed AS (
  SELECT *,
         regexp_full_match(line, '\s*') AS blank,
         coalesce(j IS NOT NULL AND json_type(j) = 'OBJECT'
           AND len(list_filter(json_keys(j), lambda k: k NOT IN ('id', 'subreddit', 'title', 'selftext', 'ups',
                   'num_comments', 'engagement', 'permalink', 'created_utc'))) = 0
           AND coalesce(json_type(j, '$.id'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(j, '$.subreddit'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(j, '$.title'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(j, '$.selftext'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(j, '$.permalink'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(j, '$.ups'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
           AND coalesce(json_type(j, '$.num_comments'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
           AND coalesce(json_type(j, '$.engagement'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
           AND coalesce(json_type(j, '$.created_utc'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'),
           false) AS ok
  FROM checked
), lines AS (
  SELECT ingest_date, CASE WHEN ok THEN json_extract_string(line, '$.id') END AS id,
         CASE WHEN ok THEN json_extract_string(line, '$.subreddit') END AS subreddit
  FROM parsed WHERE NOT blank
), configured AS (
  SELECT lower(name) AS name FROM communities WHERE name IS NOT NULL
), gone AS (
  SELECT id FROM (SELECT id, subreddit FROM lines UNION ALL SELECT id, subreddit FROM raw_posts)
  WHERE id IS NOT NULL AND subreddit IS NOT NULL AND lower(subreddit) NOT IN (FROM configured)
), listed AS (
SELECT DISTINCT ingest_date, hour, id FROM (
    SELECT ingest_date, hour,
           regexp_replace(line, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS id
    FROM manifests) WHERE id <> ''
), rows AS (
  SELECT 'landing' AS layer, ingest_date, id, subreddit FROM lines
  UNION ALL SELECT 'manifest', ingest_date, id, NULL FROM listed
  UNION ALL SELECT 'raw', ingest_date, id, subreddit FROM raw_posts
), marked AS (
  SELECT layer, ingest_date,
         CASE WHEN id IS NOT NULL THEN id IN (FROM gone)
              ELSE subreddit IS NOT NULL AND lower(subreddit) NOT IN (FROM configured) END AS removed
  FROM rows
)
SELECT layer, ingest_date, count(*) FILTER (removed) AS removed, count(*) FILTER (NOT removed) AS kept
FROM marked
GROUP BY layer, ingest_date
