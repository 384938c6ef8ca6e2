"""Small tables of texts for the corpus operators."""

import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ta", "vo") for b in ("ba", "den", "fi", "gor", "lim", "s", "")]


@pytest.fixture(scope="session")
def prose():
    """Made-up texts with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    make = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passage, base = make(30), make(200).split()
    rows = [make(rng.randint(1, 300)) for _ in range(60)] + [f"{make(40)} {passage}\n{make(20)}" for _ in range(12)]
    for _ in range(25):
        copy = list(base)
        for _ in range(rng.randint(0, 8)):
            copy[rng.randrange(200)] = rng.choice(WORDS)
        rows.append(" ".join(copy))
    rows += [rows[0]] * 4 + ["", None, " \t\n", "one", "Éa 漢字 😀 ne ru", "ka " * 3000, make(9000)]
    return list(enumerate(rows, start=10))


@pytest.fixture(scope="session")
def docs(spark, prose):
    """``prose`` with a column whose name an operator adds, and one it uses inside."""
    rows = [(i, t, "x", i) for i, t in prose]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, score STRING, block BIGINT").repartition(5)
