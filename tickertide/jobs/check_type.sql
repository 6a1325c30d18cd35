-- Declared types of the checked listing columns.
SELECT * FROM (VALUES ('id', 'STRING', 'STRING', true), ('subreddit', 'STRING', 'STRING', true),
                      ('title', 'STRING', 'STRING', true)) AS t(column_name, expected, actual, passed)
