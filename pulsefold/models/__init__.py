"""Statistical models, each fitted on the full dataset in distributed passes. Only coefficients,
whose size is independent of the data, are collected to the driver.
"""
