SELECT *, end_date + (7 - isodow(end_date))::INT AS WeekEndingDate FROM date_spine
