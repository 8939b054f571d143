SELECT * FROM ({{checked_lines}}) WHERE reason IS NULL
