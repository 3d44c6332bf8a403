"""Staging: parse each platform's raw JSON into the seven-column schema shared by all feeds."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    col,
    format_string,
    lit,
    size,
    struct,
    to_json,
    when,
)

from spendmart.functions.payload import (
    PayloadReader,
    json_type,
    parse_payload_once,
    sql_string,
)
from spendmart.sources.feeds import Feeds, FeedSpec, has_parsed_payload

PAYLOAD_COLUMNS = ("campaign_id", "campaign_name", "ad_cost", "ad_date")
STAGED_COLUMNS = ("raw_id", "synced_timestamp", *PAYLOAD_COLUMNS, "platform")


def with_parsed_payload(raw_df: DataFrame) -> DataFrame:
    """Add a Variant ``payload`` column from ``raw_payload`` (JSON text or already parsed)."""
    return raw_df.withColumn("payload", F.expr(_parsed_payload_expr(raw_df)))


def get_payload_reader(raw_df: DataFrame) -> PayloadReader:
    """Return a reader for the ``payload`` column added by :func:`with_parsed_payload`."""
    return PayloadReader(
        "payload", None if has_parsed_payload(raw_df) else "raw_payload"
    )


def with_payload_fields(raw_df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add ``payload`` and the four typed spend fields of a feed."""
    fields = {
        name: F.expr(expr) for name, expr in _payload_field_exprs(raw_df, spec).items()
    }
    return with_parsed_payload(raw_df).withColumns(fields)


def unreadable_values(spec: FeedSpec) -> Column:
    """Return an array of (column_name, found_type) for non-null values that failed to parse.

    Requires ``raw_payload`` and the columns added by :func:`with_payload_fields`.
    """

    def build_error(
        column: str, is_present: Column, parsed_col: str, found_type: Column
    ) -> Column:
        details = struct(
            lit(column).alias("column_name"), found_type.alias("found_type")
        )
        return when(col(parsed_col).isNull() & is_present, details)

    has_payload = col("raw_payload").isNotNull()
    errors = [build_error("raw_payload", has_payload, "payload", lit("malformed"))]
    typed_keys = {
        "campaign_id": spec.id_key,
        "ad_cost": spec.cost_key,
        "ad_date": spec.date_key,
    }
    for column, key in typed_keys.items():
        found_type = json_type(F.expr(PayloadReader("payload").value(key)))
        errors.append(build_error(column, found_type != "null", column, found_type))
    return array(*errors)


def stage_feed(
    raw_df: DataFrame, spec: FeedSpec, *, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert a batch or streaming feed to the staging schema, without deduplicating.

    Only the field that fails to parse becomes null, so a bad row never fails a build. With
    ``strict``, evaluating the result fails on the first malformed payload or unparseable value.
    ``keep`` lists additional columns of ``raw_df`` to pass through.
    """
    typed_df = with_payload_fields(raw_df, spec)
    if strict:
        typed_df = _fail_on_unreadable(typed_df, spec)
    staged_df = typed_df.withColumns(
        {"raw_id": col("id"), "platform": lit(spec.platform)}
    )
    return staged_df.select(*STAGED_COLUMNS, *keep)


def stage_feeds(feeds: Feeds, *, strict: bool = False) -> dict[str, DataFrame]:
    """Stage every feed and return the DataFrames keyed by view name."""
    return {
        spec.staged_view: stage_feed(df, spec, strict=strict)
        for spec, df in feeds.items()
    }


def register_staged_views(
    feeds: Feeds, *, strict: bool = False
) -> dict[str, DataFrame]:
    """Stage every feed and register it as a temporary view, without materializing it."""
    staged_dfs = stage_feeds(feeds, strict=strict)
    for name, df in staged_dfs.items():
        df.createOrReplaceTempView(name)
    return staged_dfs


def create_staged_views(
    spark: SparkSession,
    source_database: str,
    target_database: str,
    specs: Iterable[FeedSpec],
) -> None:
    """Create persistent, non-materialized staging views over the catalog's raw tables."""
    for spec in specs:
        source = f"{source_database}.{spec.raw_table}"
        raw_df = spark.read.table(source)
        fields = ", ".join(
            f"{expr} AS {name}"
            for name, expr in _payload_field_exprs(raw_df, spec).items()
        )
        spark.sql(f"""
            CREATE OR REPLACE VIEW {target_database}.{spec.staged_view} AS
            SELECT id AS raw_id, synced_timestamp, {fields}, {sql_string(spec.platform)} AS platform
            FROM (SELECT *, {_parsed_payload_expr(raw_df)} AS payload FROM {source})
        """)


def _parsed_payload_expr(raw_df: DataFrame) -> str:
    return (
        "raw_payload"
        if has_parsed_payload(raw_df)
        else parse_payload_once("raw_payload")
    )


def _payload_field_exprs(raw_df: DataFrame, spec: FeedSpec) -> dict[str, str]:
    reader = get_payload_reader(raw_df)
    read_id = reader.integer if spec.id_type == "integer" else reader.text
    return {
        "campaign_id": read_id(spec.id_key),
        "campaign_name": reader.text(spec.name_key),
        "ad_cost": reader.money(spec.cost_key),
        "ad_date": reader.date(spec.date_key),
    }


def _fail_on_unreadable(typed_df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Assert that all values parsed, using a filter so column pruning cannot remove the check."""
    errors = array_compact(unreadable_values(spec))
    message = format_string(
        f"unreadable values in {spec.raw_table}, id %s: %s", col("id"), to_json(errors)
    )
    return typed_df.where(assert_true(size(errors) == 0, message).isNull())
