"""Small static tables defined in code or configuration."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small number of Python tuples.

    The rows are embedded in the query plan as a single literal. Unlike with ``createDataFrame``,
    reading them starts no Python workers, and the optimizer knows that the relation is small.
    """
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    rows_literal = from_json(
        lit(json.dumps(records, default=str)), ArrayType(row_type), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(rows_literal))
