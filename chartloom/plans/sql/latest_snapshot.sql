-- uses: newest_lines
SELECT * FROM newest_lines
