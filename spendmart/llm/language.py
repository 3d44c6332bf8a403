"""Identify languages by the nearest of several centroids per language.

A text is a unit vector of TF-IDF weights of its hashed character 1- to 3-grams. Spherical k-means
gives each language a few centroids, so that its scripts and genres need not be alike. A text gets
the language of the centroid with the largest cosine, and is rejected if it is much further from
that centroid than texts of its length usually are.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, pmod, xxhash64

from spendmart.llm.arrays import (
    flatten_bytes,
    iter_text_chunks,
    lengths_to_offsets,
    iter_chunk_slices,
)
from spendmart.llm.frames import wrap_rows, unwrap_rows
from spendmart.operators.lookups import lookup_join
from spendmart.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 14
_N_FEATURES = 1 << _FEATURE_BITS
# Texts are of similar length if their numbers of n-grams have as many binary digits.
_N_LENGTH_BANDS = 34
_CHUNK_LIMITS = {"max_bytes": 1 << 19, "max_rows": 256}
_KMEANS_PASSES = 20


@dataclass(frozen=True)
class LanguageModel:
    """Its size depends on the number of languages only: 64 kB per centroid."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    centroid_language: np.ndarray
    # The mean cosine of the training texts, by language and length band.
    usual_cosine: np.ndarray

    def nearest(self, grams: _NgramCounts) -> tuple[np.ndarray, np.ndarray]:
        """Each text's language number and cosine. Ties go to the language that sorts first."""
        cosines = grams.vectors(self.idf) @ self.centroids.T
        return self.centroid_language[cosines.argmax(1)], cosines.max(1).astype(
            float
        ).clip(0, 1)


def train_language_model(
    documents: DataFrame,
    *,
    centroids_per_language: int = 4,
    sample_per_language: int = 800,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Learn from the rows that have a language and a text with a letter.

    Document frequencies and usual distances come from all of them. Only the centroids are fitted
    on a sample: at most ``sample_per_language`` distinct texts of each language, picked by hash.
    Without such rows the model knows no language. More than ``MAX_LANGUAGES`` labels are an error.
    """
    labelled = documents.select(
        col(language_column).cast("string").alias("lang"),
        make_valid_utf8(text_column).alias("text"),
    ).where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed = labelled.withColumn("hash", xxhash64("text"))
    slots = hashed.groupBy("lang", pmod("hash", sample_per_language).alias("slot"))
    chosen = materialize(slots.agg(F.min("hash").alias("hash")), "language-sample")
    languages = sorted(
        row.lang for row in chosen.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")

    idf = _inverse_document_frequencies(labelled)
    sample = lookup_join(hashed, chosen, ["lang", "hash"], "semi").distinct()
    clusters = sample.groupBy("lang").applyInArrow(
        lambda texts: _fit_centroids(texts, idf, centroids_per_language),
        "lang string, number int, centroid binary",
    )
    fitted = sorted(clusters.collect())
    model = LanguageModel(
        languages,
        idf,
        centroids=np.array([np.frombuffer(row.centroid, np.float32) for row in fitted]),
        centroid_language=np.array([languages.index(row.lang) for row in fitted], int),
        usual_cosine=np.zeros((len(languages), _N_LENGTH_BANDS)),
    )
    return (
        replace(model, usual_cosine=_compute_expected_cosines(labelled, model))
        if fitted
        else model
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_closeness: float = 0.4,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row, from its whole text alone.

    ``score`` is the cosine to the nearest centroid. A text is rejected, though it keeps its nearest
    language, if that is below ``min_closeness`` times the usual cosine for its language and length.

    A text that is null, empty or without a letter is ``und``, scores 0 and is rejected. A model
    without languages calls every text ``und`` and rejects no other. Repeated rows get equal
    results, an empty table gives an empty result, and input columns named like the results are
    replaced.
    """

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        is_letter = _letter_table()
        names = pa.array([*model.languages, UNDETERMINED])
        for texts in iter_text_chunks(batches, **_CHUNK_LIMITS):
            grams = _NgramCounts(texts, is_letter)
            language = np.full(len(texts), len(model.languages))
            score = np.zeros(len(texts))
            rejected = grams.band == 0
            if len(model.centroids):
                nearest, score = model.nearest(grams)
                language = np.where(rejected, language, nearest)
                rejected |= (
                    score < min_closeness * model.usual_cosine[nearest, grams.band]
                )
            yield pa.StructArray.from_arrays(
                [names.take(language), score.round(4), rejected],
                ["lang_pred", "score", "rejected"],
            )

    # Declared nondeterministic, the function is not evaluated a second time for a later filter.
    verdict = classify.asNondeterministic()(make_valid_utf8(text_column))
    results = {
        name: col("verdict")[name] for name in ("lang_pred", "score", "rejected")
    }
    return unwrap_rows(wrap_rows(documents, verdict=verdict), **results)


class _NgramCounts:
    """The n-gram counts of some texts, as sparse rows. Runs of non-letters count as one space."""

    def __init__(self, texts: pa.Array, is_letter: np.ndarray):
        lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
        framed = pc.binary_join_element_wise(" ", lowered, " ", "")
        whole = flatten_bytes(framed)[0].tobytes().decode()
        points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        points = points * is_letter[points]
        lengths = np.asarray(pc.utf8_length(framed))
        rows = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, lengths
        )

        counts_once = np.ones(len(points), bool)
        counts_once[1:] = (points[1:] | points[:-1]) != 0
        counts_once[lengths_to_offsets(lengths)[:-1]] = True
        points = points[counts_once]
        rows = rows[counts_once]

        cells = []
        hashes = np.ones(len(points) + 1, np.uint32)
        for n in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ hashes[:-1] >> 15) + points[n:]
            hashes *= np.uint32(0x9E3779B1)
            is_gram = rows[n:] == rows[:-n] if n else points != 0
            cells.append((rows[n:] | hashes >> 32 - _FEATURE_BITS)[is_gram])
        cells, self.counts = np.unique(np.concatenate(cells), return_counts=True)
        self.cells = cells.astype(np.int64)
        self.rows, self.features = (
            self.cells >> _FEATURE_BITS,
            self.cells & _N_FEATURES - 1,
        )
        # Band 0 holds the texts without any letter.
        self.band = np.frexp(np.bincount(self.rows, self.counts, len(texts)))[1]

    def vectors(self, idf: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(self.counts, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(np.bincount(self.rows, weights * weights))
        dense = np.zeros((len(self.band), _N_FEATURES), np.float32)
        dense.ravel()[self.cells] = weights / norms[self.rows]
        return dense


def _letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The cell after the last feature counts the texts.
        is_letter = _letter_table()
        totals = np.zeros(_N_FEATURES + 1, np.int64)
        for texts in iter_text_chunks(
            (batch["text"] for batch in batches), **_CHUNK_LIMITS
        ):
            totals[:-1] += np.bincount(
                _NgramCounts(texts, is_letter).features, minlength=_N_FEATURES
            )
            totals[-1] += len(texts)
        yield _nonzero_cells(totals)

    totals = _sum_over_partitions(labelled.select("text"), count, _N_FEATURES + 1)
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _fit_centroids(sample: pa.Table, idf: np.ndarray, n_centroids: int) -> pa.Table:
    """Spherical k-means on one language's sample, started from its first texts in hash order."""
    texts = sample.sort_by("hash")["text"]
    is_letter = _letter_table()
    vectors = np.empty((len(texts), _N_FEATURES), np.float32)
    filled = 0
    for some in iter_text_chunks(texts.chunks, **_CHUNK_LIMITS):
        vectors[filled : filled + len(some)] = _NgramCounts(some, is_letter).vectors(
            idf
        )
        filled += len(some)

    centroids = vectors[:n_centroids]
    for _ in range(_KMEANS_PASSES):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = (nearest == np.unique(nearest)[:, None]).astype(np.float32) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1e-12)
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], len(centroids)),
            "number": np.arange(len(centroids), dtype=np.int32),
            "centroid": [centroid.tobytes() for centroid in centroids],
        }
    )


def _compute_expected_cosines(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """Mean cosines of the rightly classified texts. Longer texts are nearer to their centroid.

    A band without texts is interpolated, and none expects more than a band of longer texts.
    """
    shape = (2, *model.usual_cosine.shape)
    millionths = 1_000_000

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_letter = _letter_table()
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            truth = np.asarray(pc.index_in(batch["lang"], pa.array(model.languages)))
            for portion in iter_chunk_slices(batch["text"], **_CHUNK_LIMITS):
                grams = _NgramCounts(batch["text"][portion], is_letter)
                language, cosine = model.nearest(grams)
                right = language == truth[portion]
                cells = language[right], grams.band[right]
                np.add.at(totals[0], cells, 1)
                np.add.at(
                    totals[1], cells, (cosine[right] * millionths).astype(np.int64)
                )
        yield _nonzero_cells(totals.ravel())

    counts, sums = _sum_over_partitions(labelled, measure, int(np.prod(shape))).reshape(
        shape
    )
    usual = np.zeros(counts.shape)
    for language, (count, total) in enumerate(zip(counts, sums)):
        bands = np.flatnonzero(count)
        means = np.minimum.accumulate((total[bands] / count[bands] / millionths)[::-1])[
            ::-1
        ]
        usual[language] = np.interp(
            np.arange(_N_LENGTH_BANDS), [0, *bands], [0, *means]
        )
    return usual


def _nonzero_cells(totals: np.ndarray) -> pa.RecordBatch:
    cells = np.flatnonzero(totals)
    return pa.record_batch({"cell": cells, "total": totals[cells]})


def _sum_over_partitions(rows: DataFrame, tally: Callable, n_cells: int) -> np.ndarray:
    """Add up the array of ``n_cells`` integers that ``tally`` makes of each partition."""
    parts = rows.mapInArrow(tally, "cell bigint, total bigint")
    totals = np.zeros(n_cells, np.int64)
    for cell, total in parts.groupBy("cell").sum("total").collect():
        totals[cell] = total
    return totals
