SELECT
    *,
    nullif(regexp_extract(file_name, '(?s)^regional-([a-z0-9]+)-weekly-.*\.csv$', 1), '') AS market,
    regexp_extract(file_name, '\d{4}-\d{2}-\d{2}') AS date_text,
    CASE WHEN date_text NOT LIKE '0000%' THEN try_cast(date_text AS DATE) END AS chart_date,
    regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines,
    coalesce(
        lines[1] = 'rank,uri,artist_names,track_name,source,'
            || 'peak_rank,previous_rank,weeks_on_chart,streams',
        false
    ) AS has_header
FROM chart_files
