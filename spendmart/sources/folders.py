"""Explicit schemas and readers for the tables in an input folder.

Each table is stored at ``<folder>/<name>.parquet``, as a single file or a folder of files. Schemas
are never inferred, so opening a table triggers no Spark job and schema drift cannot change a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SCHEMA = _schema(
    id=LongType(), synced_timestamp=TimestampNTZType(), raw_payload=StringType()
)
PARSED_RAW_SCHEMA = _schema(
    id=LongType(), synced_timestamp=TimestampNTZType(), raw_payload=VariantType()
)
INBOX_SCHEMA = _schema(
    line_id=LongType(),
    delivery_date=DateType(),
    platform=StringType(),
    id=LongType(),
    synced_text=StringType(),
    payload_text=StringType(),
)
HOLIDAY_SCHEMA = _schema(
    holiday_date=DateType(), area=StringType(), holiday_name=StringType()
)
BUDGET_SCHEMA = _schema(
    budget_id=LongType(),
    platform=StringType(),
    campaign_id=StringType(),
    budget_month=DateType(),
    amount=DecimalType(12, 2),
    set_at=TimestampNTZType(),
)

INBOX_TABLE = "sync_inbox"


def table_path(folder: str, table: str) -> str:
    """Return the path of a table in an input folder."""
    return f"{folder}/{table}.parquet"


def read_table(
    spark: SparkSession, folder: str, table: str, schema: StructType
) -> DataFrame:
    """Read a table from an input folder with an explicit schema."""
    return spark.read.schema(schema).parquet(table_path(folder, table))


def read_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records delivered by the sync service that are awaiting ingestion."""
    return read_table(spark, folder, INBOX_TABLE, INBOX_SCHEMA)


def read_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw feed of revenue attributed to campaigns."""
    return read_table(spark, folder, "raw_revenue", RAW_SCHEMA)


def read_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manually maintained calendar of national and regional holidays."""
    return read_table(spark, folder, "holiday_calendar", HOLIDAY_SCHEMA)


def read_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the monthly campaign budgets as entered by planners, including revisions."""
    return read_table(spark, folder, "campaign_budgets", BUDGET_SCHEMA)
