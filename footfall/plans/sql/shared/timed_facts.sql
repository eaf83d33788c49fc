-- The stored facts whose time is on record, with their date and country.
SELECT f.*, t.time::DATE AS date FROM ({placed_facts}) f JOIN wh_times t ON t.id = f.event_date_key
