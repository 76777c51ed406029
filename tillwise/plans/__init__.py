"""Jobs: each reads the source tables below a root folder and returns a DataFrame.

A job function takes ``(spark, root)``, where ``root`` holds one Parquet file
per source table (``<root>/pos_sales.parquet`` and so on).  Jobs that write
tables (marts, exports, round trips) write below the session's shared work
folder and return what they read back.
"""
