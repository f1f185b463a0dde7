-- Malformed landed lines with the reason.
SELECT file_name, line_no, line, reason FROM (
  SELECT *, CASE
    WHEN line = '' THEN 'blank'
    WHEN length(line) - length(replace(line, ',', '')) >= 2 THEN 'extra_fields'
    WHEN length(line) - length(replace(line, ',', '')) = 0 THEN 'one_field'
    WHEN split_part(line, ',', 1) = '' OR split_part(line, ',', 2) = '' THEN 'empty_field'
  END AS reason FROM group_lines)
WHERE reason IS NOT NULL
