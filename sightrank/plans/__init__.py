"""Jobs over table folders: each reads its tables and returns a DataFrame.

A table folder holds ``<table>.parquet`` files or folders. The functions that
take ``(spark, tables_dir)`` are the runnable queries; the DataFrame-level
functions beside them hold the logic and can be reused on any input.
"""
