"""Document quality by attention-based multiple-instance learning.

Labels are known for documents only, but what makes a document bad may fill just
some of its passages.  So every passage of ``PASSAGE_WORDS`` words is encoded by
itself, a gated attention layer weighs the passages, and the weighted sum is
scored.  Encoder, attention and score are learnt together from document labels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import slices, split_words

PASSAGE_WORDS = 50
SAMPLE_TEXTS = 2000  # most labelled documents to learn from
HIDDEN = 16
ATTENTION = 8
_CLASSES = 10

# Kinds of bytes: lower case, upper case, digit, space, line break, sentence mark,
# exclamation or question mark, vertical bar, other sign, non-ASCII.
_KIND = np.full(256, 8, dtype=np.int64)
_KIND[0x61:0x7B], _KIND[0x41:0x5B], _KIND[0x30:0x3A], _KIND[0x80:] = 0, 1, 2, 9
_KIND[[0x20, 0x09]], _KIND[[0x0A, 0x0D]] = 3, 4
_KIND[list(b".,;:'-")], _KIND[list(b"!?")], _KIND[ord("|")] = 5, 6, 7
FEATURES = _CLASSES + 6


def passage_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the document that each belongs to.
    A text without words has one passage of zeros."""
    words = split_words(column)
    first = words.first
    place = np.arange(len(words.doc)) - first[words.doc]
    begins = np.flatnonzero(place % PASSAGE_WORDS == 0)
    empty = np.flatnonzero(np.diff(first) == 0)
    doc = np.concatenate([words.doc[begins], empty])
    out = np.zeros((len(doc), FEATURES), dtype=np.float32)
    if len(begins):
        n = np.diff(np.append(begins, len(words.doc)))
        passage = np.repeat(np.arange(len(begins)), n)
        span = words.start[begins]
        ends = words.end[np.append(begins[1:], len(words.doc)) - 1]
        # Bytes before the first word belong to no passage.
        of_byte = np.searchsorted(span, np.arange(span[0], len(words.data)), side="right") - 1
        kinds = np.bincount(of_byte * _CLASSES + _KIND[words.data[span[0] :]], minlength=len(begins) * _CLASSES)
        kinds = kinds.reshape(-1, _CLASSES)
        length = (words.end - words.start).astype(np.float64)
        mean = np.add.reduceat(length, begins) / n
        square = np.add.reduceat(length**2, begins) / n
        again = np.zeros(len(words.doc))
        again[1:] = (words.hash[1:] == words.hash[:-1]) & (passage[1:] == passage[:-1])
        keyed = np.sort((passage.astype(np.uint64) << np.uint64(40)) | (words.hash >> np.uint64(24)))
        fresh = np.ones(len(keyed), dtype=bool)
        fresh[1:] = keyed[1:] != keyed[:-1]
        distinct = np.bincount((keyed[fresh] >> np.uint64(40)).astype(np.int64), minlength=len(begins))
        out[: len(begins), :_CLASSES] = kinds / np.maximum(kinds.sum(axis=1, keepdims=True), 1)
        out[: len(begins), _CLASSES:] = np.column_stack(
            [
                mean / 10,
                np.sqrt(np.maximum(square - mean**2, 0)) / 10,
                np.add.reduceat(again, begins) / n,
                distinct / n,
                n / PASSAGE_WORDS,
                np.log1p(ends - span) / 10,
            ]
        )
    order = np.argsort(doc, kind="stable")
    return out[order], doc[order]


class PassageAttention:
    """Passage encoder, gated attention and document score."""

    def __init__(self, seed: int = 5) -> None:
        draw = np.random.default_rng(seed)
        shape = {"enc": (FEATURES, HIDDEN), "enc0": (HIDDEN,), "gate": (HIDDEN, ATTENTION), "tone": (HIDDEN, ATTENTION), "att": (ATTENTION,), "out": (HIDDEN,), "out0": (1,)}
        self.weights = {k: draw.normal(0, 0.3, s) * (not k.endswith("0")) for k, s in shape.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, begins: np.ndarray, doc: np.ndarray) -> tuple:
        w = self.weights
        h = np.tanh(x @ w["enc"] + w["enc0"])
        tone, gate = np.tanh(h @ w["tone"]), 1 / (1 + np.exp(-h @ w["gate"]))
        e = (tone * gate) @ w["att"]
        e = np.exp(e - np.maximum.reduceat(e, begins)[doc])
        a = e / np.add.reduceat(e, begins)[doc]
        z = np.add.reduceat(a[:, None] * h, begins)
        return h, tone, gate, a, z, 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["out0"], -30, 30)))

    def score(self, features: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each document; ``doc`` is sorted and without gaps."""
        begins = np.searchsorted(doc, np.arange(doc[-1] + 1))
        return self._forward((features - self.mean) / self.scale, begins, doc)[-1]

    def fit(self, features: np.ndarray, doc: np.ndarray, label: np.ndarray, rounds: int = 300, rate: float = 0.02) -> None:
        """Full-batch Adam on the cross-entropy of document labels."""
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        x, begins = (features - self.mean) / self.scale, np.searchsorted(doc, np.arange(len(label)))
        w = self.weights
        first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for step in range(1, rounds + 1):
            h, tone, gate, a, z, p = self._forward(x, begins, doc)
            error = (p - label) / len(label)
            to_z = (error[:, None] * w["out"])[doc]
            to_a = (h * to_z).sum(axis=1)
            to_e = a * (to_a - np.add.reduceat(a * to_a, begins)[doc])
            to_tone = to_e[:, None] * w["att"] * gate * (1 - tone**2)
            to_gate = to_e[:, None] * w["att"] * tone * gate * (1 - gate)
            to_h = (a[:, None] * to_z + to_tone @ w["tone"].T + to_gate @ w["gate"].T) * (1 - h**2)
            slope = {
                "enc": x.T @ to_h, "enc0": to_h.sum(axis=0), "gate": h.T @ to_gate, "tone": h.T @ to_tone,
                "att": (tone * gate).T @ to_e, "out": z.T @ error, "out0": error.sum(keepdims=True),
            }
            for k, g in slope.items():
                g = g + 1e-5 * w[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                w[k] = w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> PassageAttention:
    """Learn from at most about ``SAMPLE_TEXTS`` rows of ``labels`` (key, 0 or 1), chosen by a hash of the key.

    Rows with a null key or label, or without a document, teach nothing; repeated
    rows count each.  With nothing to learn from every text scores 0.5 or near it.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label_col).isNotNull()).select(key, F.col(label_col).alias("label"))
    most = int(SAMPLE_TEXTS / max(known.count(), 1) * (1 << 20)) + 1
    chosen = known.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < most)

    @F.arrow_udf("binary")
    def passages(texts: pa.Array) -> pa.Array:
        found = []
        for part in slices(texts):
            features, doc = passage_features(part)
            found += [features[a:b].tobytes() for a, b in zip(*(np.searchsorted(doc, np.arange(len(part)), side) for side in ("left", "right")))]
        return pa.array(found, pa.binary())

    rows = docs.select(key, F.col(text_col).alias("text")).join(chosen, key).select("label", passages("text").alias("passages")).collect()
    model = PassageAttention()
    if rows:
        bags = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in rows]
        model.fit(np.vstack(bags), np.repeat(np.arange(len(bags)), [len(b) for b in bags]), np.array([float(r["label"]) for r in rows]))
    return model


def quality_score(text: Column, model: PassageAttention) -> Column:
    """Chance (0 to 1) that a text has label 1; null and empty texts are scored as one empty passage."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [model.score(*passage_features(part)) for part in slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return scored(text)
