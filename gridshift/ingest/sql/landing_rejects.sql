SELECT file_id, line_no, file_path, reason, line
FROM $parsed_lines
WHERE reason IS NOT NULL
