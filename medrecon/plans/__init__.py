"""Jobs: each reads the feed tables under a folder and returns a result DataFrame.

Every job function has the signature ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding ``<table>.parquet`` for each input table.  Nothing is collected; the caller
decides which action to run.
"""
