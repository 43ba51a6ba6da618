-- Every delivery, decoded.
WITH bodies AS {{deliveries}}
SELECT * FROM {{decoded_bodies}}
