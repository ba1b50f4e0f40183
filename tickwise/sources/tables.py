"""Read the stored tables of a data folder with their explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def ensure_utc(spark: SparkSession) -> None:
    """Days, windows and labels are defined in UTC; pin the session time zone to it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    ensure_utc(spark)
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))
