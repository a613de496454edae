import random

import pytest

WORDS = [a + b for a in ("ra", "to", "mi", "ke", "su") for b in ("la", "ne", "do", "vi", "pa", "gu")]


@pytest.fixture(scope="session")
def prose():
    """Made-up text of n words, the same for the same seed."""

    def make(n: int, seed: int = 0) -> str:
        draw = random.Random(seed)
        return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def documents(spark, prose):
    """Made-up documents with copies, near copies, repeated rows, nulls, ties and one long text.
    ``copies`` and ``size`` are extra columns whose names clash with results."""
    base = prose(80, 1)
    near = base.split()
    near[40] = "changed"
    far = near[:20] + prose(60, 2).split()
    rows = [
        (1, base, "a"), (2, base.upper(), "a"), (3, " ".join(near), "b"), (4, " ".join(far), None),
        (5, None, "b"), (6, "", "a"), (7, " \t\n", "c"), (8, "one two", "c"), (9, "One  two", "c"),
        (10, prose(9000, 3), "a"), (10, "again", "a"), (10, "again", "a"), (None, prose(50, 4), None),
        (11, "la " * 90, "b"), (12, prose(60, 5) + "\n" + base, "b"),
    ]
    return spark.createDataFrame([(*r, "extra", 0) for r in rows], "doc_id long, text string, source string, copies string, size int")
