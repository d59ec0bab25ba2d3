"""Relational sources and sinks reached through Spark's JDBC data source.

The operational member table is read in parallel slices: one ``WHERE`` predicate per
member-code range, plus one slice for null codes, which a plain ``partitionColumn``
read would fold into its first slice. Every row matches exactly one predicate, so no
row is lost or read twice. Connection details (URL, user, password, driver) come in
as options from the caller; nothing is stored here.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlake.schema import RAW_COLUMNS, RAW_SCHEMA

KEY = "member_id"


def quoted(name: str, url: str = "") -> str:
    """A column name as SQL text, in the quotes of the database that ``url`` names.

    MySQL, MariaDB and Spark quote names with backticks, other databases with double quotes.
    """
    mark = "`" if not url or url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
    return mark + name.replace(mark, 2 * mark) + mark


def _database_names(column_names: Mapping[str, str] | None) -> dict[str, str]:
    """Database name of each raw column; columns that are not mapped keep their name."""
    return {c: c for c in RAW_COLUMNS} | {ours: db for db, ours in (column_names or {}).items()}


def range_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """Disjoint predicates covering every value of an integer ``column``, nulls included.

    ``[lower, upper]`` is cut into ``slices`` ranges of near-equal width; the first
    range is open below and the last open above, so values outside the bounds still
    land in exactly one slice. A final ``IS NULL`` predicate takes the null codes.
    """
    if slices < 1:
        raise ValueError("slices must be at least 1")
    if upper < lower:
        raise ValueError("upper bound below lower bound")
    width = (upper - lower + 1) / slices
    cuts = sorted({lower + int(round(i * width)) for i in range(1, slices)})
    preds = []
    start = None
    for cut in cuts + [None]:
        lo = f"{column} >= {start}" if start is not None else None
        hi = f"{column} < {cut}" if cut is not None else None
        if lo and hi:
            preds.append(f"{lo} AND {hi}")
        elif lo or hi:
            preds.append(lo or hi)
        else:
            preds.append(f"{column} IS NOT NULL")
        start = cut
    preds.append(f"{column} IS NULL")
    return preds


def key_bounds(spark: SparkSession, url: str, table: str, options: Mapping[str, str], key: str = KEY):
    """Minimum and maximum of ``key``, computed inside the database (one small query)."""
    key = quoted(key, url)
    row = (
        spark.read.format("jdbc")
        .options(**options)
        .option("url", url)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .load()
        .first()
    )
    return row["lo"], row["hi"]


def read_member_table(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str],
    slices: int,
    bounds: tuple[int, int] | None = None,
    column_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """The whole raw member table, read in ``slices`` parallel code ranges plus a null slice.

    ``column_names`` maps database column names to the raw column names when they
    differ. Text is kept byte for byte; the result carries the declared raw schema.
    """
    names = _database_names(column_names)
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, options, names[KEY])
    key = quoted(names[KEY], url)
    predicates = [f"{key} IS NULL"] if lo is None else range_predicates(key, int(lo), int(hi), slices)
    rows = spark.read.jdbc(url, table, predicates=predicates, properties=dict(options))
    return rows.select(*[F.col(quoted(names[f.name])).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def read_query(spark: SparkSession, url: str, sql: str, options: Mapping[str, str]) -> DataFrame:
    """The result of ``sql`` run inside the database; only the result crosses the connection."""
    return spark.read.format("jdbc").options(**options).option("url", url).option("query", sql).load()


def new_members_query(
    source_table: str, warehouse_table: str, key: str = KEY,
    column_names: Mapping[str, str] | None = None, url: str = "",
) -> str:
    """The new-member extract as one statement for the database that ``url`` names.

    Rows whose code equals no warehouse code; null codes match nothing and pass. ``key`` is
    the warehouse's code column; ``column_names`` maps the source's column names to ours.
    """
    names = _database_names(column_names)
    cols = ", ".join(f"s.{quoted(names[c], url)} AS {quoted(c, url)}" for c in RAW_COLUMNS)
    return (
        f"SELECT {cols} FROM {source_table} s WHERE NOT EXISTS "
        f"(SELECT 1 FROM {warehouse_table} w WHERE w.{quoted(key, url)} = s.{quoted(names[KEY], url)})"
    )


def write_table(df: DataFrame, url: str, table: str, options: Mapping[str, str], mode: str = "append") -> None:
    """Append to (creating when absent) or replace a database table.

    ``mode="overwrite"`` with ``truncate`` keeps the table definition and replaces
    its rows; each task writes its own partition in its own transaction, so a failed
    append is repaired by rerunning the anti-join load, which skips what landed.
    """
    writer = df.write.format("jdbc").options(**options).option("url", url).option("dbtable", table)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.mode(mode).save()
