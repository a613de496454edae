"""Quality rules that judge a document by its text and by the host it comes from.

Every document is measured once.  Rule failures are summed per host, and each
host's failure rate is shrunk towards the rate of all hosts with a beta prior
whose strength comes from how much hosts really differ, so that a host with few
documents is not condemned by chance.  A host whose shrunk rate reaches
``REJECT`` for any rule takes its remaining documents with it.

Everything is a DataFrame expression.  Texts are read once and never move: only
their measures are stored, summed per host and joined with the host verdicts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored

REJECT = 0.5
LEAST_STRENGTH = 1.0  # documents that the prior counts as, however much hosts differ
SPACE = r"\x20\x09-\x0D"
WINDOW = 3

# A document that fails one of these goes, whatever its host.
TEXT_RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
# These count against the host only.
HOST_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "odd_words": "n_words > 0 and (word_chars < 3 * n_words or word_chars > 10 * n_words)",
    "repeated_lines": "n_dup_lines > 0 and 100 * n_dup_lines > 30 * n_lines",
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def window_hashes(words: Column) -> Column:
    """A hash of every run of ``WINDOW`` words, in order."""
    last = F.greatest(F.size(words) - WINDOW + 1, F.lit(0))
    windows = F.arrays_zip(*[F.slice(words, i + 1, last) for i in range(WINDOW)])
    return F.transform(windows, lambda window: F.xxhash64(window))


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a window that the text holds at least twice.

    Windows are sorted by hash, so equal ones become neighbours; this takes
    n log n steps for a text of n words, and only texts that repeat a window."""
    windows = F.sort_array(F.transform(hashes, lambda window, at: F.struct(window.alias("hash"), at.alias("at"))))
    covered = F.transform(F.array(windows), _covered)[0]
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0)


def _covered(windows: Column) -> Column:
    """How many words the windows cover that have a neighbour of equal hash."""
    equal = lambda window, other: F.coalesce(F.get(windows, other)["hash"] == window["hash"], F.lit(False))
    twice = F.filter(windows, lambda window, i: equal(window, i - 1) | equal(window, i + 1))
    places = F.transform(twice, lambda window: F.array(*[window["at"] + i for i in range(WINDOW)]))
    return F.size(F.array_distinct(F.flatten(places)))


def measured(docs: DataFrame, text: Column) -> DataFrame:
    """(others, and ``MEASURES`` of ``text``, all long); a null text counts as empty.
    ``others`` is a struct of all columns of ``docs``."""
    text = F.coalesce(text, F.lit(""))
    without = lambda kind: F.length(F.regexp_replace(text, kind, ""))
    split = docs.select(
        F.struct("*").alias("others"),
        without(f"[{SPACE}]+").alias("word_chars"),
        without(r"[^#*$%&|<>]+").alias("n_symbols"),
        F.array_remove(F.split(text, f"[{SPACE}]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines"),
    ).withColumn("windows", window_hashes(F.col("words")))
    found = {
        "n_words": F.size("words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("windows")),
        "n_lines": F.size("lines"),
    }
    return split.select("others", *[value.cast("long").alias(name) for name, value in found.items()])


def _host_rates(measures: DataFrame) -> DataFrame:
    """(host, n_docs, and for each rule the host's shrunk failure rate)."""
    rules = TEXT_RULES | HOST_RULES
    failed = [F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()]
    hosts = stored(measures.groupBy("host").agg(F.count("*").alias("n_docs"), *failed), "hosts")
    return hosts.select("host", "n_docs", *[_shrunk(F.col(name), *_prior(hosts, name)).alias(name) for name in rules])


def _prior(hosts: DataFrame, rule: str) -> tuple[float, float | None]:
    """Mean failure rate of all documents, and how many documents the beta prior counts as.

    The strength follows from how far host rates spread beyond what chance gives to
    hosts that are all alike.  None stands for hosts that chance alone explains."""
    n, bad = F.col("n_docs"), F.col(rule)
    total = hosts.agg(F.count("*"), F.sum(n), F.sum(bad), F.sum(bad * bad / n), F.sum(n * n.cast("double"))).first()
    n_hosts, docs, failures, squares, sizes = (float(x or 0) for x in total)
    mean = failures / docs if docs else 0.0
    if not 0 < mean < 1 or n_hosts < 2:
        return mean, None
    spread = (squares - failures * mean) / (mean * (1 - mean)) - (n_hosts - 1)
    alike = spread / (docs - sizes / docs - (n_hosts - 1)) if docs > n_hosts else 0.0
    return mean, (max(1 / alike - 1, LEAST_STRENGTH) if alike > 0 else None)


def _shrunk(failures: Column, mean: float, strength: float | None) -> Column:
    if strength is None:
        return F.lit(mean)
    return (failures + mean * strength) / (F.col("n_docs") + strength)


def judge_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Every row of ``docs`` without its text, with ``MEASURES``, ``base_failed``, ``host_rate`` and ``kept``.

    ``base_failed`` says that the text fails a rule of ``TEXT_RULES``; ``host_rate``
    is the largest shrunk failure rate of its host, over all rules; ``kept`` is true
    where the text passes and the host stays below ``REJECT``.

    A null text counts as empty and fails; rows with a null host share one host.
    Repeated rows are each judged and count each.  Extra columns pass through, except
    those named like a result, which are replaced.  An empty table gives no rows.
    """
    results = (*MEASURES, "base_failed", "host_rate", "kept")
    passed = [c for c in docs.columns if c != text_col and c not in results]
    source = docs.select(F.struct(*passed).alias("row"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    split = measured(source, F.col("text"))
    measures = stored(split.select("others.row", "others.host", *MEASURES, "n_lines"), "measures")
    rates = _host_rates(measures)
    hosts = rates.select(F.col("host").alias("rated"), F.greatest(*(TEXT_RULES | HOST_RULES)).alias("host_rate"))
    joined = measures.join(stored(hosts, "rates"), F.col("host").eqNullSafe(F.col("rated")), "left")
    failed = F.expr(" or ".join(f"({rule})" for rule in TEXT_RULES.values()))
    return joined.select(
        "row.*", *MEASURES, failed.alias("base_failed"), "host_rate", (~failed & (F.col("host_rate") < REJECT)).alias("kept")
    )
