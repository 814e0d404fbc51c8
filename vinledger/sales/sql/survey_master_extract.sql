WITH sales AS (SELECT * FROM vehicles)
SELECT * FROM {{survey_records}}
