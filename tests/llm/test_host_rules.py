import re
from collections import Counter

import pytest

from strata.llm.host_rules import MEASURES, judge_documents

COLUMNS = "doc_id long, source string, text string, kept string"


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count(spark, prose):
    texts = [
        None, "", " \n\t", "a b", "a b c a b c", "a a a a", "x\ny\nx\n \nx", "é #tag <b> 100%\r\n& ü",
        prose(30000, 1), "la " * 5000, (prose(30, 2) + "\n") * 3, "a b c d a b c", "\v\fa\vb\fc",
    ]
    docs = spark.createDataFrame([(i, "a", text, "clash") for i, text in enumerate(texts)], COLUMNS)
    found = {row.doc_id: tuple(row[m] for m in MEASURES) for row in judge_documents(docs).collect()}
    assert found == {i: counted(text) for i, text in enumerate(texts)}


@pytest.fixture(scope="module")
def verdicts(spark, prose):
    """Hosts with (good, bad) documents; repeated ids and a null host included."""
    hosts = {"good": (60, 2), "bad": (5, 60), "single": (1, 1), None: (20, 1)}
    good = [(1, host, prose(80, i), "") for host, (n, _) in hosts.items() for i in range(n)]
    bad = [(2, host, "too short", "") for host, (_, n) in hosts.items() for _ in range(n)]
    return judge_documents(spark.createDataFrame(good + bad, COLUMNS)).collect()


def test_a_host_of_failing_documents_takes_its_good_ones_along(verdicts):
    assert {row.source: row.kept for row in verdicts if not row.base_failed} == {"good": True, "bad": False, "single": True, None: True}


def test_failing_documents_go_and_all_rows_return(verdicts):
    assert len(verdicts) == 150
    assert all(row.base_failed == (row.doc_id == 2) for row in verdicts)
    assert not any(row.kept for row in verdicts if row.base_failed)


def test_few_documents_condemn_no_host(verdicts):
    rates = {row.source: row.host_rate for row in verdicts}
    assert rates["good"] < rates["single"] < 0.5 < rates["bad"] < 60 / 65


def test_empty_table_and_single_host(spark, prose):
    assert judge_documents(spark.createDataFrame([], COLUMNS)).count() == 0
    alone = judge_documents(spark.createDataFrame([(1, "a", prose(60), "")], COLUMNS)).first()
    assert alone.kept and alone.host_rate == 0
