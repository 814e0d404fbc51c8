-- Every data line with its header's names, its unquoted cells and the reason against it, if any.
SELECT *,
       CASE WHEN verdict <> 'ok' THEN 'bad_header'
            WHEN NOT regexp_full_match(bare || ';', '(("([^"]|"")*"|[^";]*);)+') THEN 'bad_quotes'
            WHEN len(cells) < len(names) THEN 'too_few_fields'
            WHEN len(cells) > len(names) THEN 'too_many_fields' END AS reason
FROM (
    SELECT l.*, c.verdict, c.extra_names, string_split(h.bare, ';') AS names,
           list_transform(regexp_extract_all(l.bare || ';', '("(?:[^"]|"")*"|[^";]*);', 1), lambda v:
               CASE WHEN starts_with(v, '"') THEN replace(substr(v, 2, length(v) - 2), '""', '"')
                    ELSE v END) AS cells
    FROM {{bare_lines}} l
    JOIN {{feed_file_check}} c ON c.file_name = l.file_name
    LEFT JOIN {{bare_lines}} h ON h.file_name = l.file_name AND h.line_no = 1
    WHERE l.line_no > 1 AND l.bare <> ''
)
