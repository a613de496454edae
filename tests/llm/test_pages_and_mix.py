import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm.source_mix import mix_sources, word_count
from strata.llm.url_filter import judge_urls
from strata.llm.web_archive import read_captures, write_archive


def test_archives_give_back_every_page(spark, scratch):
    page = "<p>ä</p>" * 200
    rows = [(1, "http://a.org/x?y", page), (2, None, page), (3, "http://b.org", "small"), (4, "u\r\nv", None),
            (5, "http://c.org/", "\r\n\r\nWARC/1.1\r\n\r\n" * 90), (6, "http://a.org/x", "small"), (6, "http://a.org/x", "small")]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc", "2024-01-01T00:00:00Z")
    found = read_captures(spark, f"{scratch}/warc").collect()
    back = sorted((int(r["metadata"]["fields"]["page-id"]), r["response"]["kind"], bytes(r["response"]["payload"] or b"").decode()) for r in found)
    assert back == [(i, "revisit" if i == 1 else "response", "" if i == 1 else html or "") for i, _, html in rows]
    revisit = next(r for r in found if r["response"]["kind"] == "revisit")
    assert revisit["metadata"]["fields"]["refers-to-page"] == "2" and revisit["request"]["record_id"]
    assert revisit["response"]["digest"] == hashlib.sha1(page.encode()).hexdigest()
    assert revisit["response"]["http_length"] == len(page.encode())


def test_rules_win_by_length_and_templates_judge_the_rest(spark):
    rules = {"net/": "block", "x.net/ok/": "allow", "org/ads/": "block"}
    urls = ["http://A.x.NET/ok/1", "http://x.net/no", "http://notnet/", "http://x.net", None, "no scheme", "ftp://s.org/ads/1#f", "http://s.org/news/1"]
    rows = [(i, u, "old") for i, u in enumerate(urls)] + [(50 + i, f"http://s.org/ads/{i}", "old") for i in range(30)]
    found = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string"), rules).collect()}
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) for i in range(8)] == [
        ("a.x.net", "/ok/1", "x.net/ok/", "allow"), ("x.net", "/no", "net/", "block"), ("notnet", "/", None, "allow"),
        ("x.net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("s.org", "/ads/1", "org/ads/", "block"), ("s.org", "/news/1", None, "allow"),
    ]
    assert len(found) == len(rows) and found[50]["purity"] > 0.5 > found[7]["purity"]


def test_mix_meets_its_targets_and_repeats_itself(spark, prose):
    rows = [(i, prose(5 + i % 40, i), None if i % 4 == 3 else "abc"[i % 4]) for i in range(2000)] + [(9000, None, "a"), (9001, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs).cache()
    sums = mixed.groupBy("source", "source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 45 and r["most"] <= 2 for r in sums)
    assert sum(r["target"] for r in sums) == pytest.approx(1.5 * sum(r["source_size"] for r in sums))
    # Weights 5, 2, 1, 5, 2 for a, b, c, z and null: a stops at its double, z is empty.
    targets = {r["source"]: r["target"] / r["source_size"] for r in sums if r["source_size"]}
    assert targets["a"] == 2 and targets["b"] > targets["c"]
    again = {(r["doc_id"], r["copies"]) for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {(r["doc_id"], r["copies"]) for r in mixed.collect()}


def test_words_are_split_at_ascii_white_space_only(spark):
    row = spark.createDataFrame([("a b c\x0bd\x1ce",)], "text string").select(word_count(F.col("text"))).first()
    assert row[0] == 3
