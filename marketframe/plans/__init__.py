"""Jobs: each reads the landing area of one folder and returns a DataFrame.

A job function takes the session and the folder holding the landed tables
(``bar_downloads.parquet``, ``download_requests.parquet``, ...), plus its own
parameters, and returns the result as a DataFrame.  Jobs that store a table
write it as a new version in the warehouse (see ``marketframe.sources.store``)
and return the stored rows.
"""
