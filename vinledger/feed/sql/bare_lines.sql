-- feed_lines with `bare`: the text without one trailing CR and a header's byte order mark.
SELECT *, regexp_replace(
           CASE WHEN line_no = 1 AND starts_with(line_text, chr(65279)) THEN substr(line_text, 2)
                ELSE line_text END, '\r$', '') AS bare
FROM feed_lines
