-- The stages of a run whose feed is all of feed_rows.
WITH incoming AS (SELECT *, []::VARCHAR[] AS extras FROM feed_rows)
SELECT * EXCLUDE (extras) FROM {{staged_rows}}
