SELECT * FROM sleep_boxplots
