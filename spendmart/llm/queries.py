"""Queries that run each corpus operator on its full input table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
)

from spendmart.llm.host_words import count_words
from spendmart.llm.language import identify_languages, train_language_model
from spendmart.llm.minhash import MinHashConfig, find_near_duplicate_groups
from spendmart.llm.neighbours import build_index, find_nearest_neighbours
from spendmart.llm.packing import pack_documents
from spendmart.llm.piece_model import PieceModel
from spendmart.llm.pieces import decode_pieces, encode_pieces
from spendmart.llm.quality import calibrate_cutoffs, apply_quality_rules
from spendmart.llm.sharding import assign_shards
from spendmart.llm.substring_dedup import remove_duplicate_substrings
from spendmart.llm.tables import read_corpus_table
from spendmart.llm.token_ids import get_tokenizer_path
from spendmart.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    match_rules,
    train_url_model,
)

BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
N_SHARDS = 8
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings; return the removed spans and a hash of the remaining text."""
    deduped = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    text_bytes = _to_binary_or_empty("text")
    kept_bytes = _to_binary_or_empty("kept_bytes")
    return deduped.select(
        "doc_id",
        length(text_bytes).cast("bigint").alias("n_bytes"),
        (length(text_bytes) - length(kept_bytes)).cast("bigint").alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2(kept_bytes, 256).alias("kept_sha256"),
        "removed_spans",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count, with their sizes and checksums."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(documents, N_SHARDS).select(
        "doc_id",
        (length(_to_binary_or_empty("text")).cast("bigint") + 1).alias("size"),
        crc32(_to_binary_or_empty("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_language_model(documents.where(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every fiftieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % 50 == 0)
    return find_nearest_neighbours(build_index(embeddings), queries, k=5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter results, using per-source cutoffs calibrated on labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    calibration = calibrate_cutoffs(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return apply_quality_rules(documents, calibration).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


def document_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    model = PieceModel.load(get_tokenizer_path(PIECE_VOCABULARY))
    encoded = encode_pieces(read_corpus_table(spark, data_dir, "documents"), model)
    return decode_pieces(encoded, model, text_column="decoded").select(
        "doc_id",
        coalesce(array_size("ids"), lit(0)).cast("bigint").alias("n_ids"),
        col("decoded").eqNullSafe(col("text")).alias("round_trip"),
        "ids",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a 0.8 similarity threshold."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, MinHashConfig(shingle_words=4))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL, training the classifier on the pages that match a rule.

    Host names are segmented using word counts from the text of all pages.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select(regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    urls = pages.select("page_id", "url")
    model = train_url_model(match_rules(urls, URL_RULES), count_words(texts))
    return classify_urls(urls, model, URL_RULES).drop("url")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens and return each chunk's position."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(documents, get_tokenizer_path(BYTE_PAIR_VOCABULARY)).drop(
        "ids"
    )


def _to_binary_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("binary"), lit(b""))
