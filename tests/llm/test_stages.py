"""The operators that the corpus pipeline chains, on rows that share ids, lack values
or have columns named like those of the operators. All texts are made up for the
tests."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from grantlens.llm.mixing import first_words, mix_documents, plan_mix
from grantlens.llm.near_duplicates import keep_one_of_each_group
from grantlens.llm.secret_scan import find_secrets, masked

WORDS = [f"w{i}" for i in range(60)]
LONG, CLOSE = " ".join(WORDS), " ".join([*WORDS, "end"])
CLASHES = ["_id", "_kinds", "_part", "_of", "_row", "_key", "size", "copy", "row", "component", "taken"]
ROWS = [
    (4, LONG, "a"), (2, CLOSE, "b"), (2, "one more text\n\twith lines and the id of another", "a"), (2, "a third text with that id", "a"),
    (None, LONG, None), (None, None, "a"), (7, None, "a"), (8, "", None), (8, "", None), (9, " token: abcdefgh1 \n and more  text ", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    named = [F.lit(i).alias(c) for i, c in enumerate(CLASHES)]
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string").select("*", *named)


def order(row):
    return tuple((v is None, str(v)) for v in row)


def test_only_near_duplicates_go(docs):
    left = keep_one_of_each_group(docs)
    assert left.columns == docs.columns
    got = sorted([tuple(r)[:3] for r in left.collect()], key=order)
    assert got == sorted([r for r in ROWS if r[1] != LONG], key=order)
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_the_mix_keeps_columns_and_line_breaks(docs):
    mixed = mix_documents(docs, (3.0, 1.0, 2.0))
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    texts = defaultdict(set)
    for doc_id, text, _ in ROWS:
        texts[doc_id].add(text)
    for row in rows:
        assert [row[c] for c in CLASHES] == list(range(len(CLASHES)))
        assert any(t and t.startswith(row["text"]) for t in texts[row["doc_id"]])
    planned = plan_mix(docs, (3.0, 1.0, 2.0))
    assert sum(len(r["text"].split()) for r in rows) == planned.agg(F.sum("taken")).first()[0]
    assert mix_documents(docs.limit(0), (3.0,)).count() == 0


def test_first_words_keep_blanks(spark):
    text = " \n one  two\n\nthree\tfour "
    cut = spark.createDataFrame([(text, n) for n in (1, 2, 3)], "t string, n long").select(first_words(F.col("t"), F.col("n")))
    assert [r[0] for r in cut.collect()] == [" \n one", " \n one  two", " \n one  two\n\nthree"]


def test_secrets_with_any_column_names(docs):
    found = find_secrets(docs)
    assert found.columns == [*docs.columns, "secrets"]
    texts = [r[0] for r in found.select(masked(F.col("text"), F.col("secrets"))).collect()]
    assert sorted(texts, key=str) == sorted([" [secret] \n and more  text " if "token" in (t or "") else t for _, t, _ in ROWS], key=str)
    assert find_secrets(docs.limit(0)).count() == 0
