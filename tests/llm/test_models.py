import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from strata.llm import language_id, language_model
from strata.llm.decontamination import benchmark_items
from strata.llm.language_id import UNKNOWN, fit_languages, language_of
from strata.llm.language_model import RARE, fit_window_model, pseudo_likelihood
from strata.llm.quality import fit_quality, quality_score

# Made-up languages of a few words each.
SPEECH = {"xa": "the river runs over stones and under trees", "xb": "der fluss läuft über steine und unter bäumen"}


def texts(n, seed=0):
    draw = np.random.default_rng(seed)
    return [(i, " ".join(draw.choice(SPEECH[lang].split(), 12)), lang) for i in range(n) for lang in [list(SPEECH)[i % 2]]]


def test_languages_of_texts_not_learnt_from(spark):
    kind = "doc_id long, text string, lang string"
    model = fit_languages(spark.createDataFrame(texts(60) + [(900, "the", None), (901, None, "xa")], kind))
    odd = [(-1, None, UNKNOWN), (-2, "", UNKNOWN), (-3, "12 !?", UNKNOWN)]
    found = spark.createDataFrame(texts(40, seed=1) + odd, kind).select("lang", language_of(F.col("text"), model).alias("r")).collect()
    assert all(r["lang"] == r["r"]["lang"] and 0 <= r["r"]["score"] <= 1 for r in found)
    assert [r["r"]["rejected"] for r in found] == [False] * 40 + [True] * 3


def test_trigram_weights_count_all_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_TEXTS", 20)
    rows = texts(300)
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    held = (language_id.trigram_counts(pa.array([r[1] for r in rows])) > 0).sum(axis=0)
    assert np.allclose(model.idf, np.log(301 / (1 + held)) + 1, atol=1e-5)


def test_no_labelled_text_means_no_language(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert docs.select(language_of(F.col("text"), fit_languages(docs)).alias("r")).first()["r"]["lang"] == UNKNOWN


def test_quality_finds_a_bad_passage_in_good_text(spark, prose):
    good = [(i, prose(120, i), 1) for i in range(60)]
    bad = [(100 + i, prose(60, i) + " SPAM!! SPAM!!" * 40 + " " + prose(60, 500 + i), 0) for i in range(60)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    held = F.col("doc_id") % 4 == 0
    model = fit_quality(rows.select("doc_id", "text"), rows.where(~held).select("doc_id", "quality"))
    found = rows.where(held).select("quality", quality_score(F.col("text"), model).alias("score")).collect()
    assert all((r["score"] > 0.5) == (r["quality"] == 1) for r in found)
    empty = spark.createDataFrame([(None,), ("",)], "text string").select(quality_score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in empty)


def test_benchmark_items_exact_edited_and_absent(spark, prose):
    item, other = prose(60, 50), prose(40, 51)
    edited = item.split()
    edited[30] = "changed"
    half = " ".join(item.split()[:30])
    docs = [(1, f"{prose(50, 1)} {item.upper()}! {prose(50, 2)}"), (2, f"{prose(9, 3)} {' '.join(edited)}"), (3, half + prose(70, 4)), (4, None), (5, ""), (6, f"{other} {item}")]
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "of the"), (11, item)], "item_id long, text string")
    found = spark.createDataFrame(docs, "doc_id long, text string").select("doc_id", benchmark_items(F.col("text"), benchmark).alias("held"))
    rows = {r["doc_id"]: {(h["item_id"], h["first_word"]) for h in r["held"]} for r in found.collect()}
    assert rows == {1: {(7, 50), (11, 50)}, 2: {(7, 9), (11, 9)}, 3: set(), 4: set(), 5: set(), 6: {(8, 0), (7, 40), (11, 40)}}


def test_model_prefers_text_like_the_corpus(spark):
    rows = spark.createDataFrame(texts(400), "doc_id long, text string, lang string")
    model = fit_window_model(rows)
    shuffled = " ".join(f"w{i}" for i in range(12))
    found = spark.createDataFrame([(texts(1, 5)[0][1],), (shuffled,), (None,)], "text string").select(pseudo_likelihood(F.col("text"), model).alias("r")).collect()
    known, strange, none = (r["r"] for r in found)
    assert known["n_words"] == strange["n_words"] == 12 and known["log_probability"] > strange["log_probability"]
    assert (none["n_words"], none["log_probability"]) == (0, 0)


def test_model_tells_uncommon_words_from_unknown_ones(spark):
    """Made-up words in pairs, more of them than places of their own."""
    rows = [(i, " ".join(f"a{(i + j) % 600} b{(i + j) % 600}" for j in range(40))) for i in range(600)]
    model = fit_window_model(spark.createDataFrame(rows, "doc_id long, text string"))
    odd = " ".join(f"x{i} y{i}" for i in range(40))
    found = spark.createDataFrame([(rows[7][1],), (odd,)], "text string").select(pseudo_likelihood(F.col("text"), model)["log_probability"]).collect()
    assert found[0][0] > found[1][0] + 40
    _, ids, around = model.tokens(pa.array(["a1 b1 a2"]))
    places = RARE + len(model.frequent)
    chances = model.log_probabilities(np.arange(places), np.repeat(around[1:2], places, axis=0))
    assert abs(np.exp(chances).sum() - 1) < 1e-3


def test_rare_words_differ_by_how_often_they_occur(spark, monkeypatch):
    """Made-up words too rare for a place of their own."""
    monkeypatch.setattr(language_model, "COMMON", 4)
    rows = [("often " * 40 + f"once{i}",) for i in range(20)] + [("known " * 60,), ("fill " * 900,)]
    model = fit_window_model(spark.createDataFrame(rows, "text string"))
    assert len(model.frequent) == 2
    found = spark.createDataFrame([("known",), ("once3",), ("never",)], "text string").select(pseudo_likelihood(F.col("text"), model)["log_probability"])
    known, once, never = (r[0] for r in found.collect())
    assert known > once and known > never


def test_model_learns_to_predict_every_position(spark):
    """One made-up text of eight words, repeated: each word is certain from those around it."""
    text = "a b c d e f g h"
    model = fit_window_model(spark.createDataFrame([(text,)] * 4000, "text string").coalesce(1))
    _, ids, around = model.tokens(pa.array([text]))
    assert model.log_probabilities(ids, around).min() > np.log(1 / 8) + 0.5
