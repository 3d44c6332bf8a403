"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendmart.llm.tables import SCHEMAS

SYLLABLES = {
    "north": "ka ki ko ta ti to ra ri ro na ni no sha shi".split(),
    "south": "ble fle gle mou lou vou eau ieu que cha gné dé pè".split(),
    "east": "при вет мир до ро га сло во ко ни ла".split(),
    "west": "zwu yd pf xy jj uw bz dw zy wy ybb".split(),
}
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\n\t\r\x0b\x0c",
        "one",
        "ONE",
        "two words",
        "12 34 56",
        "\0" * 70,
    ],
    *[
        "a" * 300,
        "ab " * 100,
        "é" * 60,
        "😀 " * 40,
        "no\u00a0break\u2003here\x1c\x85",
        "İK ſ",
    ],
]
# Names that the operators use for intermediate and output columns.
CONFLICTING_NAMES = """
    row key id value hash count shard slot position row_number _slice _place owner start end kept
    group node digest score verdict level subset stratum choice label n_words length piece ids pair
    side part host path rule name word token vector code radius rank
""".split()


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 3)))
        for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def table(
    spark: SparkSession, rows: Sequence[tuple], ddl: str, n_parts: int = 2
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).repartition(n_parts)


def documents(
    spark: SparkSession, rows: Sequence[tuple], n_parts: int = 2
) -> DataFrame:
    """Build a documents DataFrame from tuples of ``doc_id``, ``text`` and optional columns."""
    return table(spark, rows, SCHEMAS["documents"], n_parts)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_NAMES, "odd name.x"]}
    )
