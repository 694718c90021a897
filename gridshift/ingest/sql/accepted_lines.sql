-- The lines of the files that have no invalid line.
SELECT *
FROM $parsed_lines
QUALIFY count(reason) OVER (PARTITION BY file_id) = 0
