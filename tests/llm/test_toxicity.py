"""The toxicity model learns from every labelled text, dealt out to several tasks."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from meterflow.llm import toxicity
from meterflow.llm.labels import hash_fold
from meterflow.llm.toxicity import fit_toxicity, toxicity_score
from meterflow.session import checkpoint_root


def test_all_shards_teach_the_model(spark):
    """Texts and their insults are made up for the test. Every insult is so rare that no single shard has enough of all."""
    checkpoint_root(spark)
    rng = random.Random(3)
    pool = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(100)]
    insults = [f"zz{letter}insult" for letter in "klmnopqr"]
    insults = [word[2:3] * 4 + word for word in insults]
    rows = []
    for key in range(2400):
        words = rng.choices(pool, k=20)
        if key % 3 == 0:
            words[rng.randrange(20)] = rng.choice(insults)
        rows.append((key, " ".join(words), int(key % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), shard_texts=400)
    scored = table.where(hash_fold(F.col("doc_id"), 5) == 0).select("toxic", toxicity_score(F.col("text"), model).alias("bad")).collect()
    assert sum((r["bad"] >= 0.5) == (r["toxic"] == 1) for r in scored) >= 0.95 * len(scored)


def test_shards_send_only_the_parameters_they_moved():
    size = toxicity.PIECE + 10
    first, second = np.zeros(size, np.float32), np.zeros(size, np.float32)
    first[[3, toxicity.PIECE + 1]], second[3] = (2.0, 5.0), 4.0
    sent = [toxicity.changed_pieces(change) for change in (first, second)]
    assert [(len(s), sum(map(len, s["change"]))) for s in sent] == [(2, 8), (1, 4)]
    means = {piece: toxicity.mean_change(rows) for piece, rows in pd.concat(sent).groupby("piece")}
    assert means[0][3] == 3.0 and means[toxicity.PIECE][1] == 5.0
    assert sum(np.count_nonzero(m) for m in means.values()) == 2
