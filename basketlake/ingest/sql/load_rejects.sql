-- The delivered lines that the loaders refuse.
-- uses: checked_lines
SELECT drop_id, file_name, line_no, content, reasons FROM checked_lines WHERE len(reasons) > 0
