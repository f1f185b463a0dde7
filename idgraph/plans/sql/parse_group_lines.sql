-- Well-formed landed lines split at their one comma.
SELECT file_name, line_no, split_part(line, ',', 1) AS id, split_part(line, ',', 2) AS group_id
FROM group_lines
WHERE length(line) - length(replace(line, ',', '')) = 1
  AND length(split_part(line, ',', 1)) > 0 AND length(split_part(line, ',', 2)) > 0
