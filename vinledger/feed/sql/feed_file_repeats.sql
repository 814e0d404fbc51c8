WITH files AS (
    SELECT file_name, min(arrived_at) AS arrived_at,
           list(bare ORDER BY line_no) FILTER (bare <> '') AS content
    FROM {{bare_lines}}
    GROUP BY file_name
)
SELECT file_name, len(content) AS content_lines,
       first_value(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name)
           AS first_file,
       first_file <> file_name AS is_repeat
FROM files
WHERE len(content) >= 2
