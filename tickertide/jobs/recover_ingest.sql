-- Per day: ids added to and removed from the id lists, and raw rows before and after the reload.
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
), records AS (
  SELECT json_extract_string(line, '$.id') AS id,
         json_extract_string(line, '$.subreddit') AS subreddit,
         json_extract_string(line, '$.title') AS title,
         json_extract_string(line, '$.selftext') AS selftext,
         CAST(json_extract_string(line, '$.ups') AS BIGINT) AS ups,
         CAST(json_extract_string(line, '$.num_comments') AS BIGINT) AS num_comments,
         CAST(json_extract_string(line, '$.engagement') AS BIGINT) AS engagement,
         json_extract_string(line, '$.permalink') AS permalink,
         CAST(json_extract_string(line, '$.created_utc') AS DOUBLE) AS created_utc,
         ingest_date, hour, file_name, line_no
  FROM parsed WHERE ok AND NOT blank
), landed AS (
  SELECT DISTINCT ingest_date, hour, id FROM records WHERE trim(id) <> ''
), listed AS (
SELECT DISTINCT ingest_date, hour, id FROM (
    SELECT ingest_date, hour,
           regexp_replace(line, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS id
    FROM manifests) WHERE id <> ''
), changes AS (
  SELECT ingest_date, 1 AS added, 0 AS removed, 0 AS before, 0 AS after FROM (SELECT * FROM landed EXCEPT SELECT * FROM listed)
  UNION ALL
  SELECT ingest_date, 0, 1, 0, 0 FROM (SELECT * FROM listed EXCEPT SELECT * FROM landed)
  UNION ALL
  SELECT ingest_date, 0, 0, 0, 0 FROM listed
  UNION ALL
  SELECT ingest_date, 0, 0, 1, 0 FROM raw_posts
  UNION ALL
  SELECT ingest_date, 0, 0, 0, 1 FROM records
  UNION ALL
  SELECT ingest_date, 0, 0, 0, 1 FROM raw_posts WHERE ingest_date NOT IN (SELECT ingest_date FROM records)
)
SELECT ingest_date, CAST(sum(added) AS BIGINT) AS added_ids, CAST(sum(removed) AS BIGINT) AS removed_ids,
       CAST(sum(before) AS BIGINT) AS raw_rows_before, CAST(sum(after) AS BIGINT) AS raw_rows_after
FROM changes
GROUP BY ingest_date
