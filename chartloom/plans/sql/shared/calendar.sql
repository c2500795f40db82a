SELECT DISTINCT market, chart_date FROM chart_rows
