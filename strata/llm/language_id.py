"""Language identification by the nearest centroid of character n-grams.

A text becomes a normalised TF-IDF vector of its letter trigrams (over UTF-8
bytes, hashed to ``BUCKETS`` places).  Each language has several centroids, found
by clustering its training texts, and a text gets the language of the centroid
with the largest cosine.  It is rejected when that cosine is far below what a
text of its length would have if it were drawn from the centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import slices, text_bytes

BUCKETS = 4096
CENTROIDS = 4
SAMPLE_TEXTS = 2000  # most training texts, shared equally by the languages
LEAST_LIKENESS = 0.3  # of the cosine expected at a text's length
UNKNOWN = "und"
_ROWS = 256

# Letters as themselves in lower case, bytes of non-ASCII characters unchanged, all else as a space.
_LETTER = np.full(256, 0x20, dtype=np.uint32)
_LETTER[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTER[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTER[0x80:] = np.arange(0x80, 0x100)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray  # (BUCKETS,)
    centroids: np.ndarray  # (n, BUCKETS), unit length
    owner: np.ndarray  # (n,) index of the centroid's language
    density: np.ndarray  # (n,) chance that two trigrams of the language are alike


def trigram_counts(column: pa.Array) -> np.ndarray:
    """Counts of hashed trigrams, one row for each text."""
    data, at = text_bytes(column)
    letters = _LETTER[data]
    counts = np.zeros((len(column), BUCKETS), dtype=np.float32)
    if len(letters) < 3:
        return counts
    code = (letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
    row = np.repeat(np.arange(len(column)), np.diff(at))
    real = (letters[1:-1] != 0x20) & (row[:-2] == row[2:])
    found = np.bincount(row[:-2][real] * BUCKETS + code[real], minlength=counts.size)
    return found.reshape(counts.shape).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by cosine; each start is the row farthest from those before."""
    centres = _unit(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        used = np.unique(nearest)
        centres = _unit(np.vstack([rows[nearest == c].mean(axis=0) for c in used]))
    return centres


def _texts_with(texts: DataFrame) -> np.ndarray:
    """In how many of all texts each trigram place occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0), _ROWS):
                found += np.count_nonzero(trigram_counts(part), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(found)], ["place", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        total[row["place"]] = row["n"]
    return total


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Learn from ``docs`` with a language.  Trigrams are weighted by all of them; centroids
    come from a sample of at most about ``SAMPLE_TEXTS`` texts, chosen by a hash of ``key``,
    in equal parts from each language.
    Without any labelled text the model knows no language."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.pmod(F.xxhash64(key), F.lit(1 << 20)).alias("draw")
    )
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.ones(BUCKETS, np.float32), np.zeros((0, BUCKETS), np.float32), np.zeros(0, int), np.zeros(0))
    languages = sorted(sizes)
    chosen = F.lit(False)
    for lang in languages:
        most = int(SAMPLE_TEXTS / len(languages) / sizes[lang] * (1 << 20)) + 1
        chosen |= (F.col("lang") == lang) & (F.col("draw") < most)

    @F.arrow_udf("binary")
    def counts(texts: pa.Array) -> pa.Array:
        rows = [r for part in slices(texts, _ROWS) for r in trigram_counts(part)]
        return pa.array([np.minimum(r, 65000).astype(np.uint16).tobytes() for r in rows], pa.binary())

    sample = labelled.where(chosen).select("lang", counts("text").alias("counts")).collect()
    rows = np.vstack([np.frombuffer(r["counts"], np.uint16) for r in sample]).astype(np.float32)
    of = np.array([languages.index(r["lang"]) for r in sample])
    idf = np.log((1 + sum(sizes.values())) / (1 + _texts_with(labelled.select("text")))).astype(np.float32) + 1
    vectors = _unit(rows * idf)
    centroids, owner, density = [], [], []
    for lang in np.unique(of):
        found = _cluster(vectors[of == lang], CENTROIDS)
        share = rows[of == lang].sum(axis=0, dtype=np.float64)
        share /= max(share.sum(), 1)
        centroids.append(found)
        owner += [lang] * len(found)
        density += [float((share**2).sum())] * len(found)
    return LanguageModel(languages, idf, np.vstack(centroids).astype(np.float32), np.array(owner), np.array(density))


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` (the cosine, 0 to 1) and ``rejected``.

    ``lang`` is always the nearest language, rejected or not; null and letterless
    texts are ``UNKNOWN`` with score 0 and rejected.  A text too short for a
    trigram has score 0 and the first language.
    """

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def nearest(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        names, scores, far = [], [], []
        for part in slices(texts, _ROWS):
            counts = trigram_counts(part)
            likeness = _unit(counts * model.idf) @ model.centroids.T
            best = likeness.argmax(axis=1)
            score = np.clip(likeness[np.arange(len(best)), best], 0, 1)
            seen = counts.sum(axis=1) * model.density[best]
            names.append(model.owner[best])
            scores.append(score)
            far.append(score < LEAST_LIKENESS * np.sqrt(seen / (seen + 1)))
        known = np.asarray(lettered.fill_null(False).to_numpy(zero_copy_only=False), dtype=bool)
        name = np.array([*model.languages, UNKNOWN], dtype=object)
        none = len(model.languages)
        picked = name[np.where(known, np.concatenate(names) if names else np.zeros(0, int), none)]
        score = np.where(known, np.concatenate(scores) if scores else np.zeros(0), 0.0)
        rejected = ~known | (np.concatenate(far) if far else np.zeros(0, bool))
        return pa.StructArray.from_arrays(
            [pa.array(picked, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
            ["lang", "score", "rejected"],
        )

    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return nearest(text, text.rlike(r"\p{L}"))
