-- uses: file_lines
SELECT * FROM file_lines WHERE good AND market IS NOT NULL AND chart_date IS NOT NULL
