WITH pairs AS (SELECT DISTINCT browser, os FROM ({clean_events}) WHERE browser != '' AND os != '')
SELECT row_number() OVER (ORDER BY browser, os) AS id, * FROM ({typed_devices of pairs})
