SELECT *, pages + nonstop_share * nonstop_pages AS requests
FROM (SELECT origin, destination, nonstop_only, count(*) AS searches, avg(seconds) AS seconds,
             coalesce(nullif(avg(pages_fetched), 0), 1) AS pages, avg(nonstop_pass::INT) AS nonstop_share,
             coalesce(avg(nonstop_pages_fetched), 0) AS nonstop_pages
      FROM {{distinct_records}}
      WHERE outcome <> 'failed'
      GROUP BY ALL)
