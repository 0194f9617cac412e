"""Periodic runs of words against a search of all periods."""

import hashlib
import random
import re

import pytest
from tidemark.llm import runs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DRAW = random.Random(5)

# Texts are made up for the test.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a a a a a",
    "a a a a a a",
    "x a b a b a b a b y",
    "a b a b a b a",
    "no\x0brepeats  here\tat all but\nthis",
    "a b c d e x a b c d e y " * 5,
    "a a a a a a a b " * 4 + "b",
    "é ü é ü é ü é ü é",
    "word " * 3000,
    " ".join(f"w{i % 700}" for i in range(3300)) + " end",
    *[" ".join(DRAW.choice("ab") for _ in range(DRAW.randrange(60))) for _ in range(300)],
    *[" ".join(DRAW.choice(["a b c", "a", "b c", "a b c a b c a b c a b c"]) for _ in range(40)) for _ in range(100)],
]


def plain_runs(words):
    """(start, length, period) by comparing all words at every distance."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            passage = words[start : start + length]
            if length >= max(6, 4 * q) and all(passage[r:] != passage[:-r] for r in range(1, q) if q % r == 0):
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 1, "x") for i, text in enumerate(TEXTS)] + [(None, TEXTS[5], 2, "x"), (4, TEXTS[4], 1, "x")]
    # The last columns bear names of the result.
    return spark.createDataFrame(rows, "doc_id long, text string, start long, runs string")


def test_runs_match_all_periods(docs):
    rows = runs.collapse_runs(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        words = WORDS.findall((TEXTS[5] if r.doc_id is None else TEXTS[r.doc_id]) or "")
        found = plain_runs(words)
        assert [tuple(run) for run in r.runs] == found
        dropped = {i for start, length, period in found for i in range(start + period, start + length)}
        assert bytes(r.collapsed).decode() == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_names_the_run_with_most_periods(spark, docs):
    rows = {r.doc_id: r for r in runs.run_report(docs).collect()}
    assert tuple(rows[5])[1:6] == (1, 0, 6, 1, 6000)
    assert tuple(rows[6])[1:6] == (1, 1, 8, 2, 4000)
    assert tuple(rows[4])[1:6] == (0, None, None, None, None)
    assert rows[5].runs_sha256 == hashlib.sha256(b"0,6,1\n").hexdigest()
    assert rows[0].runs_sha256 == rows[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    # Equally many periods: the first run counts.
    twice = spark.createDataFrame([(1, "b b b b b b x a a a a a a")], "doc_id long, text string")
    assert runs.run_report(twice).first().start == 0
    assert runs.run_report(docs.filter("false")).count() == 0
