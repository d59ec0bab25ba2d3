"""Ready-to-run report and check jobs over a folder of member tables.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs from that
folder and returns a lazy DataFrame. Where a DuckDB statement can state the same
result, it sits beside the job as a ``*_SQL`` constant over views named after the
tables, so the two engines can be compared.
"""
