FROM ({fact_values of raw_stage})
ANTI JOIN (FROM wh_facts JOIN wh_times ON id = event_date_key)
    USING (event, time, unique_visitor_id)
