SELECT * FROM date_spine WHERE end_date >= DATE '2024-01-01'
