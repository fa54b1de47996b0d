"""Load raw input files into typed tables and register them in the Spark catalog."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillcast.jobs.intake import REQUIRED_INPUTS, Intake
from tillcast.jobs.monitoring import JobResult
from tillcast.operators.conform import HISTORY_RULES
from tillcast.operators.rows import union_all
from tillcast.operators.settling import deduplicate_by_period
from tillcast.sources.inputs import RawInputs
from tillcast.sources.outputs import OutputFolder, Write


def load_tables(inputs: RawInputs, output: OutputFolder, database: str) -> JobResult:
    """Write the five conformed inputs and ``input_quarantine``, and register them in ``database``.

    The history is partitioned by year. The result's ``accounts`` holds the number of rows read,
    rejected, superseded and stored for each input.
    """
    intake = Intake.read(inputs, REQUIRED_INPUTS)
    writes = [
        Write(
            HISTORY_RULES.table,
            deduplicate_by_period(intake.usable(HISTORY_RULES)),
            ["year"],
            clustered=True,
        ),
        *(
            Write(r.table, intake.conformed(r))
            for r in REQUIRED_INPUTS
            if r is not HISTORY_RULES
        ),
        Write("input_quarantine", intake.quarantine()),
    ]
    with output.update() as update:
        update.write(*writes)
    spark = output.spark
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    for write in writes:
        _register_external_table(
            spark, f"{database}.{write.table}", write, output.root.path(write.table)
        )

    stored_counts = union_all(
        output.read(table).agg(
            F.lit(table).alias("table_name"), F.count("*").alias("rows_stored")
        )
        for table in (rules.table for rules in REQUIRED_INPUTS)
    )
    row_counts = (
        intake.accounts()
        .join(stored_counts, "table_name")
        .withColumn(
            "rows_superseded", F.expr("rows_read - rows_rejected - rows_stored")
        )
        .select(
            "table_name", "rows_read", "rows_rejected", "rows_superseded", "rows_stored"
        )
    )
    return JobResult(row_counts, spark.table(f"{database}.{HISTORY_RULES.table}"))


def _register_external_table(
    spark: SparkSession, name: str, write: Write, path: str
) -> None:
    """Register ``path`` as a table. Only external tables, which own no files, may be replaced."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and isn't an external table; choose another database"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    partition_clause = (
        f"PARTITIONED BY ({', '.join(write.partition_by)})"
        if write.partition_by
        else ""
    )
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    schema_ddl = ", ".join(
        f"{column} {data_type}" for column, data_type in write.rows.dtypes
    )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema_ddl}) USING parquet {partition_clause} "
        f"LOCATION '{escaped_path}'",
        {"name": name},
    )
    if write.partition_by:
        spark.catalog.recoverPartitions(name)
