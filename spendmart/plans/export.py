"""A flat CSV extract of the star schema, for reporting tools that cannot read Parquet."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_format

from spendmart.models.star import StarSchema
from spendmart.operators.spreading import spread, task_count
from spendmart.sources.warehouse import Warehouse

EXTRACT = "bi_extract"
EXTRACT_COLUMNS = {
    "campaign_sk": "string",
    "full_date": "date",
    "spend_month": "string",
    "platform_name": "string",
    "campaign_id": "string",
    "campaign_name": "string",
    "total_ad_cost": "decimal(20,2)",
    "number_of_records": "bigint",
}

_DECLARED_COLUMNS = "bi_extract_columns"

# Quoting follows RFC 4180. Null is written as an empty field and an empty string as "".
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_flat_extract(star: StarSchema, *, with_holidays: bool = False) -> DataFrame:
    """Denormalize each fact row with its date, platform and campaign attributes.

    The fact table is repartitioned evenly while its rows are narrow, before names are joined in.
    """
    attributes = ["is_holiday"] if with_holidays else []
    n_rows = star.fact.count()
    campaign_days = spread(star.campaign_days(*attributes), n_rows, "campaign_sk")
    return (
        replace(
            star, campaigns=spread(star.campaigns, n_rows, "campaign_sk").hint("merge")
        )
        .with_campaign_names(campaign_days)
        # Spark may repartition a single-partition join, splitting a small extract into many files.
        .coalesce(task_count(campaign_days, n_rows))
        .withColumnRenamed("platform", "platform_name")
        .withColumn("spend_month", date_format("full_date", "yyyy-MM"))
        .select(*EXTRACT_COLUMNS, *attributes)
    )


def export_extract(
    star: StarSchema, target: Warehouse, *, with_holidays: bool = False
) -> str:
    """Write the extract partitioned by month and return its directory.

    Each export is written to a new directory, which becomes the target's current extract once it
    is complete. Readers therefore never see stale partitions or a partial export.
    """
    extract = build_flat_extract(star, with_holidays=with_holidays)
    with target.next_release() as snapshot:
        snapshot.exports[EXTRACT] = snapshot.new_folder(EXTRACT)
        snapshot.notes[_DECLARED_COLUMNS] = dict(extract.dtypes)
        writer = extract.write.options(**_CSV_DIALECT)
        writer.partitionBy("spend_month").csv(
            f"{target.root}/{snapshot.exports[EXTRACT]}"
        )
    return get_extract_folder(target)


def get_extract_folder(target: Warehouse) -> str:
    """Return the directory of the target's current extract."""
    return f"{target.root}/{target.current().exports[EXTRACT]}"


def read_extract(target: Warehouse) -> DataFrame:
    """Read the current extract back, with every value exactly as it was exported."""
    columns = target.current().notes.get(_DECLARED_COLUMNS, EXTRACT_COLUMNS)
    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    # By default "" is also read as null. With a unique nullValue sentinel, only empty fields are.
    reader = target.spark.read.options(
        **_CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
    )
    df = reader.schema(schema).csv(get_extract_folder(target), mode="FAILFAST")
    return df.select(*columns)
