-- uses: compiled_charts
SELECT * FROM compiled_charts
