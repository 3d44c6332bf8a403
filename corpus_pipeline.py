"""Transform raw documents into packed training sequences in five materialized stages.

Each stage takes a SparkSession, the previous stage's output, and the input directory. All stages
except the last preserve the document schema.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from spendmart.llm.frames import wrap_rows, unwrap_rows
from spendmart.llm.language import identify_languages, train_language_model
from spendmart.llm.minhash import drop_near_duplicates
from spendmart.llm.packing import pack_documents
from spendmart.llm.quality import calibrate_cutoffs, apply_quality_rules
from spendmart.llm.queries import BYTE_PAIR_VOCABULARY
from spendmart.llm.substring_dedup import remove_duplicate_substrings
from spendmart.llm.tables import read_corpus_table
from spendmart.llm.token_ids import get_tokenizer_path
from spendmart.sources.scratch import materialize_result


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text.

    Cutoffs are calibrated on the subset of ``docs`` covered by the labels table in ``sf_dir``.
    Duplicate rows are either all kept or all dropped.
    """
    calibration = calibrate_cutoffs(docs, read_corpus_table(spark, sf_dir, "labels"))
    wrapped = wrap_rows(docs, text=col("text"), source=col("source"))
    return unwrap_rows(apply_quality_rules(wrapped, calibration).where("kept"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that have no letters or match none of the languages labeled in ``docs``.

    Documents with a null ``lang`` are classified like any other. Duplicate rows are either all kept
    or all dropped.
    """
    classified = identify_languages(
        wrap_rows(docs, text=col("text")), train_language_model(docs)
    )
    return unwrap_rows(classified.where(~col("rejected")))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster, and all documents with no words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, respecting character boundaries.

    ``n_chars`` is recomputed for modified text. Documents emptied by deduplication are dropped;
    unaffected documents, including those with null or empty text, pass through unchanged.
    """
    rows = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    is_modified = size("removed_spans") > 0
    text = col("kept_bytes").cast("string")
    n_chars = when(is_modified, length(text)).otherwise(col("row.n_chars"))
    return unwrap_rows(
        remove_duplicate_substrings(rows, whole_characters=True)
        .where(~is_modified | (text != ""))
        .withColumn(
            "row", col("row").withField("text", text).withField("n_chars", n_chars)
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences; null text yields only an EOS token."""
    return pack_documents(docs, get_tokenizer_path(BYTE_PAIR_VOCABULARY))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage.

    A stage's intermediate tables are deleted as soon as its result is materialized.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
