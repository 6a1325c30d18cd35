-- Valid and invalid lines of every landing file.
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
)
SELECT ingest_date, hour, file_name,
       count(*) FILTER (WHERE ok AND NOT blank) AS loaded,
       count(*) FILTER (WHERE NOT ok AND NOT blank) AS quarantined
FROM parsed
GROUP BY ingest_date, hour, file_name
