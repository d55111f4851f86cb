"""Jobs: each reads an extract folder and returns the result DataFrame.

Every job has the signature ``job(spark, root, **params)`` where ``root`` is
the folder holding the ERP tables as ``<table>.parquet``.
"""
