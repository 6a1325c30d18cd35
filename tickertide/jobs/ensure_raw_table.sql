-- Columns of the day-partitioned raw table.
SELECT * FROM (VALUES
  ('id', 'STRING', false), ('subreddit', 'STRING', false), ('title', 'STRING', false),
  ('selftext', 'STRING', false), ('ups', 'BIGINT', false), ('num_comments', 'BIGINT', false),
  ('engagement', 'BIGINT', false), ('created_utc', 'DOUBLE', false), ('ingest_date', 'DATE', true)
) AS t(column_name, data_type, is_partition)
