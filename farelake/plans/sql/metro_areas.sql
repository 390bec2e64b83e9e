SELECT metro, list(airport) AS airports FROM metro_airports GROUP BY metro
