SELECT split, id, month_first AS released_on,
       year(month_first)::INT AS release_date_year,
       (isodow(month_first) - 1)::INT AS release_date_weekday,
       month(month_first)::INT AS release_date_month,
       weekofyear(month_first)::INT AS release_date_weekofyear,
       day(month_first)::INT AS release_date_day,
       quarter(month_first)::INT AS release_date_quarter
FROM dates WHERE NOT filled
