"""Table sinks: the append-only report table and keyed merges (upserts).

Tables live in the session catalog with an explicit location under the shared
folder.  A merge never rewrites the files it reads: it writes the merged
version to a new folder and then points the table at it, so a failed merge
leaves the previous version intact and readable.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.session import shared_dir

# The defaulter report: four nullable strings, in this order.
REPORT_COLUMNS = [
    "Customer_id",
    "Card_Defaulter_Fraud_points",
    "Personal_Loan_Defaulter_Consecutive_Missing",
    "Both_Defaulters",
]
REPORT_SCHEMA = ", ".join(f"{c} STRING" for c in REPORT_COLUMNS)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def ensure_table(spark: SparkSession, table: str, schema_ddl: str,
                 location: str | None = None) -> None:
    """Create ``table`` as a parquet table with ``schema_ddl`` if it is missing.

    Its folder is read with all subfolders: streams write theirs below it.
    """
    if table_exists(spark, table):
        return
    location = location or shared_dir(spark, "tables", table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet "
              f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'")


def batch_appender(spark: SparkSession, table: str, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each micro-batch to ``table`` exactly once.

    A micro-batch has a folder of its own, named for the query's checkpoint and
    the batch id, so a batch that is repeated after a failure replaces itself.
    """
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    query = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    folder = f"{described.first().data_type.rstrip('/')}/stream-{query}"

    def append(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{folder}/batch-{batch_id}")
        spark.catalog.refreshTable(table)
    return append


def ensure_report_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    ensure_table(spark, table, REPORT_SCHEMA, location)


def append_report_table(report: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Append report rows to ``table``, creating it with the four-string schema when missing.

    Rows are only ever appended; nothing is updated or deleted.  Returns the table.
    """
    spark = report.sparkSession
    ensure_report_table(spark, table, location)
    report.select(*REPORT_COLUMNS).write.mode("append").insertInto(table)
    return spark.table(table)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, to use it more than once or after its inputs change."""
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_once(spark: SparkSession, table: str, partition_column: str, name: str, rows: DataFrame) -> bool:
    """Store ``rows`` as the partition ``name`` of ``table``, unless it exists; whether they were stored.

    The table is created when missing.  The partition is added once its files are
    complete, which is also the record that it was taken in.
    """
    spec = "PARTITION (`{}` = '{}')".format(partition_column, name.replace("\\", "\\\\").replace("'", "\\'"))
    if not table_exists(spark, table):
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}, `{partition_column}` string) USING parquet "
                  f"PARTITIONED BY (`{partition_column}`) LOCATION '{shared_dir(spark, 'tables', table)}'")
    if spark.sql(f"SHOW PARTITIONS {table} {spec}").count():
        return False
    folder = shared_dir(spark, "tables", table, uuid.uuid4().hex)
    rows.write.mode("error").parquet(folder)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {spec} LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return True


def merge_partitions(spark: SparkSession, table: str, updates: DataFrame,
                     merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                     partition_column: str, touched: DataFrame | None = None) -> DataFrame:
    """Upsert ``updates`` into a table partitioned by ``partition_column``.

    Only the partitions the updates touch are read (partition pruning), merged
    and rewritten; the table's other partitions are not read or moved.  The
    merged partitions are written to a fresh folder and each touched partition
    is then pointed at its new files, so a reader sees a partition either
    before or after the merge, never half written.  The touched partition
    values are the only thing brought to the driver.  ``touched`` has them if
    ``merge`` also changes partitions without updates; one that it leaves empty is
    dropped from the table.
    """
    version = shared_dir(spark, "tables", table, uuid.uuid4().hex)
    if not table_exists(spark, table):
        merged = merge(None, updates)
        merged.write.mode("error").partitionBy(partition_column).parquet(version)
        fields = [f for f in merged.schema.fields if f.name != partition_column]
        part = merged.schema[partition_column]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*fields, part])
        spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet "
                  f"PARTITIONED BY (`{partition_column}`) LOCATION '{version}'")
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        return spark.table(table)
    values = updates if touched is None else touched
    touched = [r[0] for r in values.select(partition_column).distinct().collect()]
    if not touched:
        return spark.table(table)
    existing = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    current = spark.table(table).where(F.col(partition_column).isin(touched))
    merged = merge(current, updates)
    merged.write.mode("error").partitionBy(partition_column).parquet(version)
    filled = {r[0] for r in spark.read.schema(merged.schema).parquet(version).select(partition_column).distinct().collect()}
    for value in touched:
        spec = f"PARTITION (`{partition_column}` = '{value}')"
        location = f"{version}/{partition_column}={value}"
        if value not in filled:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {spec}")
        elif str(value) in existing:
            spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION '{location}'")
        else:
            spark.sql(f"ALTER TABLE {table} ADD {spec} LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)
