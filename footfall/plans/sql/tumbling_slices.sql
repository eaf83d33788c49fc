SELECT
    slice_start, slice_end, timeperiod, batch_id,
    count(*) FILTER (time < slice_end) AS nevents,
    count(DISTINCT unique_visitor_id) FILTER (time < slice_end) AS n_visitors,
    count(time) AS n_fetched
FROM ({day_slices}) LEFT JOIN raw_events ON time BETWEEN slice_start AND slice_end
GROUP BY ALL
