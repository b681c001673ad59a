"""Reading telemetry tables straight from the source database over JDBC.

Large tables are read in parallel slices of a numeric column (Spark issues one
range query per partition), so no single connection streams the whole table.
Nothing here is needed for the Parquet exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.tables import SCHEMAS, SchemaMismatch


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str, *,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 1,
                    properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` as the declared table ``name``, failing when a declared column is missing.

    With ``partition_column`` and bounds, the read is split into
    ``num_partitions`` range queries; rows outside the bounds are still read
    (by the first and last slices).
    """
    options = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions,
                             properties=options)
    else:
        df = spark.read.jdbc(url, table, properties=options)
    # Database types (INT, DATETIME, VARCHAR(n)) map to Spark types that differ
    # from the declaration in width or zone, so names are required and values
    # are cast to the declared types (a failing cast fails the job in ANSI mode).
    declared = SCHEMAS[name]
    missing = [f.name for f in declared.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"{name}: missing column(s) {', '.join(missing)}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def delete_snapshot_date(spark: SparkSession, url: str, table: str, day, properties: dict | None = None) -> int:
    """Delete one ``snapshot_date`` from a relational report table; returns rows deleted.

    Runs one parameterised statement on a single connection from the Spark
    driver, before the distributed append, so a retried run replaces its date
    instead of adding a second copy.  ``table`` must be a trusted identifier.
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        props.setProperty(str(key), str(value))
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        statement = connection.prepareStatement(f"DELETE FROM {table} WHERE snapshot_date = ?")
        statement.setDate(1, jvm.java.sql.Date.valueOf(str(day)))
        return int(statement.executeUpdate())
    finally:
        connection.close()
