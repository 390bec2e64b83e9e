SELECT * EXCLUDE (booking_url, carry_on_included, is_split_ticket)
FROM (FROM fares WHERE false UNION ALL BY NAME FROM local_fares)
