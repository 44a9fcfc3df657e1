"""The whole corpus pipeline on made-up documents: each stage's decision takes effect, and odd rows pass through."""

import random

from corpus_pipeline import STAGES, run


def test_a_small_corpus_from_raw_documents_to_tokens(spark, tmp_path):
    rng = random.Random(6)
    pool = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(500)]
    good = [" ".join(rng.choices(pool, k=60)) for _ in range(300)]
    passage = " ".join(rng.choices(pool, k=30))
    texts = [text.upper().replace(" ", "!! ") if k % 3 == 0 else text for k, text in enumerate(good)]
    texts += [texts[1], f"{passage} {good[4]}", f"{good[5]} {passage}", "", None]
    docs = [(k, text, "en", "wordless" if not text else "a", len(text or "")) for k, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k % 3 != 0), 0) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    found = run(spark, str(tmp_path))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids"] and len(STAGES) == 5
    assert len(rows) > 150 and all(r["token_ids"] for r in rows.values())
    assert sum(k % 3 == 0 for k in rows if k < 300) <= 5  # poor texts are gone
    assert 300 not in rows and {1, 301} <= rows.keys()  # of two copies the first stays
    assert passage in rows[301]["text"] and (302 not in rows or passage not in rows[302]["text"])
