import itertools
from collections import Counter

import pyarrow as pa
import pytest

from strata.llm import near_dedup
from strata.llm.components import connected_components
from strata.llm.exact_dedup import drop_duplicates, mark_duplicates
from strata.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from strata.llm.repeated_passages import cut_repeats

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_exact_duplicates_keep_the_largest_id(spark):
    rows = [(1, "Same"), (4, "sAME"), (2, "same"), (3, "ÄB"), (5, "äb"), (6, None), (7, ""), (8, "x"), (8, "x"), (None, "same")]
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, kept boolean")
    marked = [tuple(r) for r in mark_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept").collect()]
    assert Counter(marked) == Counter(
        [(1, 4, 4, False), (4, 4, 4, True), (2, 4, 4, False), (None, 4, 4, False), (3, 3, 1, True), (5, 5, 1, True),
         (6, 7, 2, False), (7, 7, 2, True), (8, 8, 2, True), (8, 8, 2, True)]
    )
    left = drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [3, 4, 5, 7, 8]


def shingles(text, size):
    words = (text or "").translate(LOWER).split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size, similarity", [(3, 0.85), (5, 0.8)])
def test_near_duplicates_equal_all_pairs(spark, documents, prose, size, similarity):
    chain = []
    for step in range(12):  # each text differs a little from the one before
        words = prose(100, 9).split()
        words[: 3 * step] = prose(3 * step, 10).split()
        chain.append((100 + step, " ".join(words)))
    rows = [(r["doc_id"], r["text"]) for r in documents.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()] + chain
    sets = {i: shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= round(100 * similarity) * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), size, similarity).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }
    assert len(set(group.values())) < len(group)


def test_no_group_of_texts_grows_with_a_chained_cluster(spark, monkeypatch):
    """Made-up texts of one template: nearly all share bands, only every tenth has a near copy."""
    template, rows = [f"t{i}" for i in range(60)], []
    for i in range(150):
        own = [f"w{i - i % 10 if i % 10 == 1 else i}x{j}" for j in range(20)]
        rows.append((i, " ".join(template + own + (["more"] if i % 10 == 1 else []))))
    link_block = near_dedup._link_block

    def bounded(shingle, percent):
        link = link_block(shingle, percent)

        def checked(block: pa.Table) -> pa.Table:
            assert block.num_rows <= 110, f"{block.num_rows} texts in one group"
            return link(block)

        return checked

    monkeypatch.setattr(near_dedup, "BLOCK", 30)
    monkeypatch.setattr(near_dedup, "_link_block", bounded)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1, 0.8).collect()
    assert {r["id"]: r["component_id"] for r in found} == {i: i - 1 if i % 10 == 1 else i for i in range(150)}


def test_near_duplicates_leave_one_of_each_group(documents):
    left = drop_near_duplicates(documents)
    assert left.columns == documents.columns
    ids = [r["doc_id"] for r in left.collect()]
    assert 1 in ids and 2 not in ids and ids.count(10) == 2 and {5, 6, 7} <= set(ids)


def test_components_of_a_path_and_a_star(spark):
    path, star = [(i, i + 1) for i in range(1, 40)], [(100, 100 + i) for i in range(1, 50)]
    found = connected_components(spark.createDataFrame(path + star + [(7, 7)], "u long, v long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 150)}


@pytest.mark.parametrize("window", [5, 35])
def test_repeated_passages_equal_brute_force(documents, window):
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    texts = [(t or "").split() for _, t in rows]
    seen = Counter(tuple(w[i : i + window]) for w in texts for i in range(len(w) - window + 1))
    want = Counter()
    for (doc_id, _), words in zip(rows, texts):
        cut = {i + j for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for j in range(window)}
        want[doc_id, len(words), len(cut), " ".join(w for i, w in enumerate(words) if i not in cut)] += 1
    found = cut_repeats(documents, window)
    assert Counter((r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in found.collect()) == want
    assert set(documents.columns) < set(found.columns)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for job in (mark_duplicates, drop_duplicates, near_duplicate_groups, drop_near_duplicates, cut_repeats):
        assert job(none).count() == 0
