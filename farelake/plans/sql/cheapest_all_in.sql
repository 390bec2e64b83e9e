SELECT row_number() OVER (ORDER BY all_in, origin, destination, depart_date, outbound_airline)::INT
           AS price_rank, *
FROM (SELECT origin, destination, depart_date, outbound_airline,
             min(price + coalesce(checked_bag_fee, 0) + coalesce(carry_on_fee, 0)) AS all_in
      FROM {{latest_fares}}
      GROUP BY ALL)
QUALIFY price_rank <= 20
