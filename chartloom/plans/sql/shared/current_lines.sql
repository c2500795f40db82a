-- uses: usable_lines
SELECT * FROM usable_lines
QUALIFY rank() OVER (
    PARTITION BY market, chart_date ORDER BY modified_at DESC, source_file DESC, file_id DESC
) = 1
