SELECT split, id,
       CASE WHEN cell IS NULL THEN 'null'
            WHEN year_first IS NOT NULL THEN 'year_first'
            WHEN month_first IS NOT NULL THEN 'month_first'
            ELSE 'invalid' END AS layout,
       coalesce(year_first, month_first) AS released_on
FROM dates WHERE NOT filled
