SELECT regexp_replace(regexp_replace(line_text, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
       count(*) AS approx_lines
FROM draw_lines
GROUP BY shape
HAVING approx_lines * 1000 >= (SELECT count(*) FROM draw_lines)
