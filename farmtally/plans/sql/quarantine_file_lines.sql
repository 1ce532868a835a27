SELECT file_id, file_name, line_no, reason, line FROM checked_lines WHERE reason IS NOT NULL
