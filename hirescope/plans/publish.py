"""Publishing the warehouse: write the star schema and marts, then check them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators.quality import quality_report
from hirescope.plans.warehouse import Warehouse
from hirescope.sources.releases import WHOLE, Releases, Table

# Independent table writes are submitted as concurrent Spark jobs.
WRITE_THREADS = 8


def warehouse_table(wh: Warehouse, releases: Releases, name: str) -> Table:
    """The table ``name`` of a warehouse's releases."""
    return Table(releases, name, wh.relation(name).schema)


def publish_warehouse(wh: Warehouse, releases: Releases, also: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Rewrite the 11 warehouse tables and release them together; return their row counts.

    ``jobs`` is written once so the eleven writes share it instead of
    each re-reading and re-deduplicating staging. ``also`` names written parts
    of other tables that belong to the same release, such as the staging table
    that the warehouse is built from. The tables are then opened by their plain
    names in the current database, by any session of its catalog. The six views
    depend on this build and are registered for its session.
    """
    for view in Warehouse.VIEWS:
        wh.relation(view).createOrReplaceTempView(view)
    wh.materialize_jobs()
    tables = {name: warehouse_table(wh, releases, name) for name in Warehouse.PUBLISHED_TABLES}
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        written = dict(zip(tables, pool.map(lambda name: tables[name].write(wh.relation(name)), tables)))
    releases.publish({**(also or {}), **written})
    for name, table in tables.items():
        wh.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{table.folder}/{written[name][WHOLE]}`")
    counts = [table.open(written[name]).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, table in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def catalog(spark: SparkSession) -> DataFrame:
    """A row for each column of the published tables, which are opened by their plain names."""
    def described(name: str) -> DataFrame:
        table = spark.table(name)
        rows = F.count(F.lit(1)).alias("row_count")
        columns = F.array(*(F.struct(F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
                                     F.count_if(F.col(field.name).isNull()).alias("null_count")) for field in table.schema))
        counted = table.agg(rows, columns.alias("columns")).select("row_count", F.explode("columns").alias("column"))
        return counted.select(F.lit(name).alias("table_name"), "column.column_name", "column.data_type", "row_count", "column.null_count")

    return reduce(DataFrame.unionByName, map(described, Warehouse.PUBLISHED_TABLES))


def check_published(wh: Warehouse, releases: Releases, report_path: str) -> DataFrame:
    """Run every declared check over the published tables and the build's views, and save the report."""
    published = {name: warehouse_table(wh, releases, name).read() for name in Warehouse.PUBLISHED_TABLES}
    return save_report(quality_report(wh.relations() | published), report_path)


def save_report(report: DataFrame, report_path: str) -> DataFrame:
    """Write a quality report and its run's status; return the report read back.

    Beside the report, ``<report_path>_status`` holds one JSON row with the
    number of checks, the number that failed and the run's status, 'failed'
    when any check has failures and 'passed' otherwise.
    """
    report.write.mode("overwrite").parquet(report_path)
    saved = report.sparkSession.read.parquet(report_path)
    failed = F.count_if(F.col("failures") > 0)
    status = saved.agg(F.count(F.lit(1)).alias("checks"), failed.alias("failed_checks")).select(
        "checks", "failed_checks",
        F.when(F.col("failed_checks") > 0, "failed").otherwise("passed").alias("status"))
    status.coalesce(1).write.mode("overwrite").json(f"{report_path}_status")
    return saved


def run_status(spark, report_path: str) -> DataFrame:
    """The status row written by ``check_published`` for a report."""
    return spark.read.schema("checks bigint, failed_checks bigint, status string").json(
        f"{report_path}_status")
