-- The label from which the device model learns.
WITH devices AS ({visitor_devices})
SELECT unique_visitor_id, nullif(device_type, 'unknown') AS known_type
FROM ({typed_devices of devices})
