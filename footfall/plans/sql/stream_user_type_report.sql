SELECT label AS user_type, nevents FROM ({full_refresh}) WHERE title = 'Events by User Type'
