"""The secret scan against Python's own pattern search. All credentials here are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from meterflow.llm.queries import document_secrets
from meterflow.llm.secret_scan import KINDS, fit_evidence, labelled_strings, secret_spans

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
FIXED = [(ASSIGN, 1, 6), (re.compile("AKIA[A-Z0-9]+"), 0, 20), (re.compile("[0-9a-f]+"), 0, 24)]
RANDOM = "ghp_x8KfQ2mZpL0vRtY7sWbN3cJd"


def plain_search(text):
    found = [(m.start(), kind, m.end()) for kind, (pattern, group, least) in enumerate(FIXED) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return sorted(found)


def made_up_texts():
    rng = random.Random(7)
    words = ["orderly", "getAccountNameOfUser", "MAXIMUM_NUMBER_OF_ROWS", "naïve", "📈", "/usr/share/words/list", "deaf", "token", "2024-01-02"]
    syllables = [a + b for a in "bcdfghjklmnpqrstvwxyz" for b in ("a", "en", "ist", "or")]
    words += ["".join(rng.choices(syllables, k=4)).replace("ba", "Ba").replace("ken", "Ken") for _ in range(2000)]
    pieces = [
        "PassWord: 'hunter22'", "token = ab", "secret:token:abcdefgh", 'api_key="x.y=z-1234"', "APIKEY=abcdef", "AKIA" + "Q7" * 8, "xAKIA" + "Z" * 15,
        "0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "token=" + "a1" * 20, "paſſword=abcdefgh",
    ]
    texts = [" ".join(rng.choices(words, k=60) + rng.choices(pieces, k=rng.randint(0, 4)) + rng.choices(words, k=3)) for _ in range(60)]
    return [*texts, None, "", " ", "token", " ".join(pieces * 300), "f" * 50_000]


@pytest.fixture(scope="module")
def evidence(spark):
    texts = made_up_texts()
    return fit_evidence(labelled_strings(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")))


def test_fixed_patterns_equal_a_plain_search(spark, evidence):
    rows = spark.createDataFrame([(t, k) for k, t in enumerate(made_up_texts())], "text string, start long")
    for text, found in rows.select("text", secret_spans(F.col("text"), evidence)).collect():
        assert [tuple(s) for s in found if s["kind"] < 3] == plain_search(text)


def test_random_strings_are_found_and_names_are_not(spark, evidence):
    texts = [f"naïve {RANDOM} getAccountNameOfUser", f"{RANDOM}/{RANDOM}", f"token={RANDOM}", "MAXIMUM_NUMBER_OF_ROWS /usr/share/words/list", "-" * 100]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string").orderBy("k")
    found = [[(s["start"], KINDS[s["kind"]], s["end"]) for s in r[0]] for r in rows.select(secret_spans(F.col("text"), evidence)).collect()]
    assert found == [[(6, "random", 34)], [(0, "random", 57)], [(0, "assign", 34)], [], []]


def test_query_counts_and_places(spark, tmp_path):
    """An empty table, then one with a row without id, a repeated row and a column named like an inner one."""
    schema = "doc_id long, text string, spans int"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_secrets(spark, f"{tmp_path}/none").count() == 0
    rows = [(1, "é token=abcdef AKIA" + "A" * 16, 0), (None, None, 0), (2, "a", 0), (2, "a", 0)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/some/documents.parquet")
    found = {(r["doc_id"], r["n_assign"], r["n_access"], r["n_hex"], r["spans"]) for r in document_secrets(spark, f"{tmp_path}/some").collect()}
    assert found == {(1, 1, 1, 0, "assign:2:14,access:15:35"), (None, 0, 0, 0, ""), (2, 0, 0, 0, "")}
