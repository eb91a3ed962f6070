"""Stored history of the two record types, read with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.schemas import CAN_SCHEMA, FCDS_SCHEMA, SPEED_SCHEMA, WIRE_SCHEMA

TABLE_SCHEMAS = {
    "can_samples": CAN_SCHEMA,
    "fcds_samples": FCDS_SCHEMA,
    "can_wire": WIRE_SCHEMA,
    "fcds_wire": WIRE_SCHEMA,
    "speed_store": SPEED_SCHEMA,
}


def read_history(spark: SparkSession, path: str, record: str = "can", fmt: str = "parquet") -> DataFrame:
    """Read stored ``can`` or ``fcds`` samples with the record's fixed schema.

    The schema is given, never inferred, so stored files with extra columns or
    a different physical order still give the record's columns in wire order.
    """
    schema = CAN_SCHEMA if record == "can" else FCDS_SCHEMA
    return spark.read.schema(schema).format(fmt).load(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def can_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "can_samples")


def fcds_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fcds_samples")
