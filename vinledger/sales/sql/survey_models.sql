-- Each listed model's name in the survey system.
SELECT code AS model_code,
       CASE WHEN label NOT LIKE '% %' THEN ''
            WHEN upper(word) IN ('SANDERO', 'KOLEOS') THEN word || ' II'
            WHEN upper(word) = 'KWID' THEN word || ' MERCOSUR'
            WHEN upper(word) = 'OROCH' THEN 'DUSTER ' || word || ' '
            WHEN upper(word) = 'NEW' THEN 'KOKEOS II'
            WHEN upper(word) = 'LOGAN' THEN 'SYMBOL II/LOGAN II'
            WHEN upper(word) = 'CAPTUR' THEN 'KAPTUR/CAPTUR'
            ELSE word || ' ' END AS survey_model
FROM (SELECT *, regexp_extract(label, '^[^ ]*') AS word FROM code_lists WHERE kind = 'model')
