WITH times AS (SELECT DISTINCT time FROM ({clean_events}))
SELECT row_number() OVER (ORDER BY time) AS id, * FROM ({dated of times})
