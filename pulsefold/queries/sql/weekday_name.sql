SELECT *, dayname(end_date) AS Weekday FROM date_spine
