-- Delivered files of 1-3 February 2019 with line counts.
SELECT src_path, COUNT(*) AS n_lines, MAX(line_no) AS max_line_no
FROM log_lines
WHERE regexp_full_match(src_path, 'log_data/[^/]*/[^/]*/2019-02-0[1-3]-events-[^/]*\.json')
GROUP BY src_path
