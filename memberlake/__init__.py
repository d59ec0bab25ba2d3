"""memberlake: PySpark jobs for gym-membership data.

Incremental loads of member records into a warehouse table (batch and Structured
Streaming), cleansing of dates, placeholders and multi-valued activity fields,
rankings and reports for the dashboard, enrolment audits against age rules, and
data-quality reconciliations between the source, warehouse, archive and serving tables.

Every transform takes and returns DataFrames built from built-in Spark functions;
nothing is collected to the driver except small, size-checked rule tables.
"""

__all__ = ["schema", "tables"]
