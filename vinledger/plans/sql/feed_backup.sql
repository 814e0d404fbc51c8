WITH incoming AS (SELECT *, []::VARCHAR[] AS extras FROM feed_rows)
SELECT * EXCLUDE (extras) FROM {{cleaned_rows}}
