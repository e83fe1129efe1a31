"""Read and register tables in the session catalog, regardless of the backing metastore."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_catalog_table(
    spark: SparkSession, database: str, table_name: str
) -> DataFrame:
    """Refresh and read ``database.table_name``, picking up files added since the last read."""
    spark.catalog.refreshTable(f"{database}.{table_name}")
    return spark.table(f"{database}.{table_name}")


def register_parquet_tables(
    spark: SparkSession, database: str, location: str, table_paths: Mapping[str, str]
) -> None:
    """Register Parquet directories as external tables. The data is neither copied nor managed."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION {location}",
        args={"database": database},
        location=location,
    )
    for table_name, path in table_paths.items():
        if not spark.catalog.tableExists(f"{database}.{table_name}"):
            spark.catalog.createTable(
                f"{database}.{table_name}", path=path, source="parquet"
            )
