"""Text operators against plain versions on small made-up documents, odd rows included."""

import math
import os
import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm import language_model
from meterflow.llm.bpe import decode_tokens, encode_text
from meterflow.llm.labels import hash_fold
from meterflow.llm.language_model import score_documents
from meterflow.llm.mixing import mixed_documents, mixing_plan
from meterflow.llm.pages import article_texts
from meterflow.llm.quality import fit_quality, quality_score
from meterflow.llm.repeats import remove_repeats
from meterflow.llm.simhash import drop_near_duplicates, near_duplicates
from meterflow.llm.toxicity import fit_toxicity, toxicity_score

SCHEMA = "doc_id long, text string, source string, words string, part long"


def made_up_documents():
    """Random words with a shared passage, exact and near copies; ``words`` and ``part`` clash with inner names."""
    rng = random.Random(3)
    pool = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(400)]
    passage = " ".join(rng.choices(pool, k=30))
    texts = [" ".join(rng.choices(pool, k=rng.randint(1, 120))) for _ in range(60)]
    texts = [f"{t}\n{passage} {t[:20]}" if k % 5 == 0 else t for k, t in enumerate(texts)]
    texts += [texts[3], texts[5], texts[5] + " extra", texts[7].upper(), "", " \t\n", None, "word " * 500, "Σέ naïve <|endoftext|> it's\x1cx 12"]
    return [(k, t, rng.choice(["a", "b", None]), "x", 1) for k, t in enumerate(texts)] + [(None, texts[5], "a", "x", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def test_tokens_equal_the_tokenizer_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = docs.select("text", encode_text(F.col("text"), path).alias("ids")).withColumn("back", decode_tokens(F.col("ids"), path)).collect()
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["back"] == library.decode(row["ids"], skip_special_tokens=False)


def test_repeats_equal_a_window_by_window_search(docs, none):
    seen, expected = set(), {}
    for key, text in sorted((d[0], d[1]) for d in made_up_documents() if d[0] is not None):
        words, new = words_of(text), []
        covered = [False] * len(words)
        for k in range(len(words) - 12):
            window = tuple(words[k : k + 13])
            new.append(window)
            if window in seen:
                covered[k : k + 13] = [True] * 13
        seen.update(new)
        expected[key] = (b" ".join(w for w, c in zip(words, covered) if not c).decode(), len(words), sum(covered))
    rows = remove_repeats(docs).collect()
    assert len(rows) == len(made_up_documents()) and sum(r["n_removed"] for r in rows) > 300
    assert {r["doc_id"]: (r["kept_text"], r["n_words"], r["n_removed"]) for r in rows if r["doc_id"] is not None} == expected
    assert [r["n_removed"] for r in rows if r["doc_id"] is None] == [0]
    assert remove_repeats(none).count() == 0


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, none):
    prints = {}
    for key, text, *_ in made_up_documents():
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints if k is not None}
    for _ in group:
        for a in group:
            group[a] = min(group[b] for b in group if (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == group
    assert {r["doc_id"]: r["bits"] % (1 << 64) for r in rows} == prints
    assert {r["doc_id"] for r in drop_near_duplicates(docs).collect()} == set(group.values())
    assert near_duplicates(none).count() == 0


def test_one_row_of_each_near_duplicate_group_is_kept_and_mixed_once(spark):
    """Made-up documents: a repeated row, and two unlike ones without an id."""
    texts = [" ".join(random.Random(k).choices("abcdefghijklmnop", k=60)) for k in range(4)]
    rows = [(1, texts[0], "a"), (1, texts[0], "a"), (2, texts[1], "a"), (None, texts[2], "a"), (None, texts[3], "a"), (None, texts[1], "a")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(rows[1:5], kept.schema).collect()))
    assert mixed_documents(kept).count() == sum(r["copies"] for r in mixing_plan(kept).collect()) == 6


def test_mix_comes_near_its_targets(docs, none):
    rows = mixing_plan(docs).collect()
    sizes = sum(r["size"] for r in rows)
    assert len(rows) == len(made_up_documents()) and sizes == sum(len(words_of(d[1])) for d in made_up_documents())
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sizes)
    for source, target in targets.items():
        taken = sum(r["size"] * r["copies"] for r in rows if r["source"] == source)
        assert target <= 2 * next(r["source_size"] for r in rows if r["source"] == source) + 1e-6
        assert abs(taken - target) <= max(r["size"] for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing_plan(docs).collect()))
    assert mixed_documents(docs).count() == sum(r["copies"] for r in rows)
    assert mixing_plan(none).count() == 0


def test_sources_without_words_take_no_part_in_the_mix(spark):
    """Made-up documents: two sources have only empty or NULL texts, then all have."""
    rows = [(1, "a b c", "a"), (2, "d e", "a"), (3, "", "b"), (4, None, "b"), (5, " ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = {r["doc_id"]: (r["source_size"], r["target"], r["copies"]) for r in mixing_plan(docs).collect()}
    assert plan.keys() == {1, 2, 3, 4, 5} and plan[3] == plan[4] == plan[5] == (0, 0.0, 0)
    assert plan[1][:2] == (5, 7.5) and plan[1][2] + plan[2][2] > 1
    assert {(r["target"], r["copies"]) for r in mixing_plan(docs.where("source <> 'a'")).collect()} == {(0.0, 0)}


def test_language_model_beats_single_words_on_held_out_texts(docs, none):
    rows = score_documents(docs, hash_fold(F.col("doc_id"), 10) == 0).collect()
    assert len(rows) == len(made_up_documents())
    assert all(r["n_tokens"] == len(words_of(d[1])) + 1 for d in made_up_documents() for r in rows if r["doc_id"] == d[0])
    assert rows[0]["train_tokens"] == sum(r["n_tokens"] for r in rows if not r["held_out"])
    tokens = {d[0]: [*re.sub(r"[A-Z]", lambda m: m[0].lower(), d[1] or "").encode().split(), None] for d in made_up_documents()}
    counts = Counter(t for r in rows if not r["held_out"] for t in tokens[r["doc_id"]])
    total = sum(counts.values())
    for r in rows:
        chances = [math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens[r["doc_id"]]]
        assert r["n_known"] == sum(counts[t] > 0 for t in tokens[r["doc_id"]]) and r["base_score"] == pytest.approx(sum(chances))
    held_out = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert all(r["score"] < 0 for r in rows)
    assert score_documents(none, F.lit(False)).count() == 0


def test_probabilities_of_all_texts_add_up_to_one(spark):
    """Learned from made-up texts that are empty or one word; longer texts than those given are very unlikely."""
    known = [(k, "a" if k % 6 == 0 else "") for k in range(600)]
    every = [" ".join(words) for length in range(10) for words in product(["a", "unseen"], repeat=length)]
    rows = spark.createDataFrame([*known, *((1000 + k, text) for k, text in enumerate(every))], "doc_id long, text string")
    scored = score_documents(rows, F.col("doc_id") >= 1000).where("held_out").collect()
    assert len(scored) == len(every)
    assert sum(10 ** r["score"] for r in scored) == pytest.approx(1, abs=0.002)


def test_counts_of_a_text_are_kept_packed(spark):
    """Made-up texts: a text's counts take less than two bytes a word."""
    words = [f"w{k % 50}" for k in range(5000)]
    docs = pa.table({"doc_id": [1, 2], "text": [" ".join(words), ""], "block": [0, 0], "held_out": [False, False]})
    asked = language_model.ask_counts(1)(docs)
    answers = language_model.add_counts(asked)
    found = language_model.text_counts(1)(docs, answers.filter(pc.equal(answers["block"], 0)))
    packed = found["counts"].to_pylist()
    assert len(packed[0]) < 2 * len(words)
    assert [len(language_model.unpack(p)) for p in packed] == [2 * len(words) + 3, 3]
    assert language_model.unpack(packed[1]).tolist() == [2, 2, 1]  # both texts start and end; only one is empty


def test_classifiers_on_held_out_texts(spark):
    """Made-up labels: shouted texts are poor, and texts with a made-up insult are toxic."""
    rng = random.Random(5)
    pool = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    rows = []
    for key in range(600):
        words = rng.choices(pool, k=40)
        poor, toxic = key % 4 == 0, key % 3 == 0
        if toxic:
            words[rng.randrange(40)] = "zzinsultzz"
        rows.append((key, " ".join(w.upper() + "!!" if poor else w for w in words), int(not poor), int(toxic)))
    table = spark.createDataFrame([*rows, (None, None, None, None), (601, "", None, None)], "doc_id long, text string, quality int, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")
    scored = table.select(
        "*", (hash_fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        quality_score(F.col("text"), fit_quality(docs, labels)).alias("good"), toxicity_score(F.col("text"), fit_toxicity(docs, labels)).alias("bad"),
    ).collect()
    assert all(0 <= r["good"] <= 1 and 0 <= r["bad"] <= 1 for r in scored)
    held_out = [r for r in scored if r["held_out"] and r["quality"] is not None]
    assert sum((r["good"] >= 0.5) == (r["quality"] == 1) for r in held_out) >= 0.95 * len(held_out)
    assert sum((r["bad"] >= 0.5) == (r["toxic"] == 1) for r in held_out) >= 0.9 * len(held_out)
    unlabelled = labels.where("false")
    assert docs.limit(3).select(quality_score(F.col("text"), fit_quality(docs, unlabelled)).alias("s")).distinct().collect()[0]["s"] == 0.5


def test_article_text_without_and_with_marked_articles(spark):
    """Made-up pages of two hosts: one marks its articles, the other has to be learned from what changes."""
    def plain(k):
        return (f"<html><body><div>Site name<div>Since 1990</div></div><div><h1>Title {k}</h1><p>Body <b>{k}</b> &amp; more  text<p>Second {k} "
                f"with enough words</div><div class='sidebar'>Side {k}</div><div class=comments><p>Reader {k}</div><footer>End</footer></body>")

    marked = "<nav>Menu</nav><article><header><h1>Head</h1></header><p>One<br>two</p><form>Search</form><script>var a='</p>'</script></article><p>Other"
    rows = [(k, f"https://plain.example/{k}", plain(k)) for k in range(6)] + [(6, "http://Marked.example", marked), (7, None, None), (8, "x", "")]
    found = {r["page_id"]: r["text"] for r in article_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in range(6):
        assert found[k] == f"Title {k}\n\nBody {k} & more text\n\nSecond {k} with enough words"
    assert (found[6], found[7], found[8]) == ("Head\n\nOne two", "", "")


def texts_of(spark, pages):
    rows = [(k, url, html) for k, (url, html) in enumerate(pages)]
    found = article_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_pages_without_a_marked_article_keep_their_text_beside_marked_ones(spark):
    """Made-up pages of one host, and of none: every other page marks its article."""
    def page(k):
        body = f"<h1>Title {k}</h1><p>Body {k} with some words</p>"
        return f"<div>Site name</div><article>{body}</article><p>Other {k}" if k % 2 else f"<div>Site name</div><div>{body}</div>"

    expected = [f"Title {k}\n\nBody {k} with some words" for k in range(8)]
    assert texts_of(spark, [("https://mixed.example/", page(k)) for k in range(8)]) == expected
    assert texts_of(spark, [(None, page(k)) for k in range(8)]) == expected


def test_copies_of_a_page_and_pages_of_other_layouts_keep_their_text(spark):
    """Made-up pages: copies of one article, two layouts on a host, and a very long page beside short ones."""
    copy = "<div>Site name</div><div><h1>Title</h1><p>The same body</p></div>"
    assert texts_of(spark, [("https://copies.example/", copy)] * 5) == ["Site name\n\nTitle\n\nThe same body"] * 5

    def short(k):
        return f"<div>Site name</div><div><h1>Title {k}</h1><p>Body {k}</p></div>"

    def table(k):
        return f"<div>Site name</div><table><tr><td>{f'Cell {k} ' * 400}</td></tr></table>"

    long = f"<div>Site name</div><div><h1>Title</h1><p>Body</p></div><section><pre>{'long ' * 5000}</pre></section>"
    pages = [short(k) for k in range(6)] + [table(k) for k in range(4)] + [long]
    found = texts_of(spark, [("https://layouts.example/", p) for p in pages])
    assert found[:6] == [f"Title {k}\n\nBody {k}" for k in range(6)]
    assert found[6:10] == [f"Cell {k} ".strip() + f" Cell {k}" * 399 for k in range(4)]
    assert found[10].endswith(("long " * 5000).strip())


def test_elements_around_the_article_are_not_dropped(spark):
    """Made-up pages with frames whose tag or class name looks like that of a menu or advert."""
    article = "<article><div class='entry-header'><h1>Title</h1></div><p>Body of some words</p></article>"
    plain = "<h1>Title</h1><p>Body of some words</p>"
    comments = f"<div class='comments'><article><p>{'Reader ' * 50}</p></article></div>"
    pages = [
        f"<div class='content has-sidebar'>{article}<div class='sidebar'>Side</div></div>",
        f"<form id='page'><label>Name</label><input><button>Send</button>{plain}<select><option>One</select></form>",
        f"<div class='sidebar widget'><p>{'Long ' * 50}</p>{article}</div>",
        f"<aside>{plain}</aside><div class='ad'>Buy</div>",
        f"<div>{plain}</div><form>Search</form><div class='related'>{'Other ' * 50}</div>{comments}",
    ]
    found = texts_of(spark, [(f"https://frame{k}.example/", page) for k, page in enumerate(pages)])
    assert found == ["Title\n\nBody of some words"] * len(pages)


def test_pages_with_deep_nesting_or_many_siblings_keep_their_text(spark):
    """Made-up pages: 10,000 nested elements, and 5,000 siblings of one kind and of many."""
    deep = [f"{'<div>' * 10_000}Deep {k}{'</div>' * 10_000}" for k in range(4)]
    wide = ["<section>" + "".join(f"<div>Part {k} {n}</div>" for n in range(5000)) + "</section>" for k in range(4)]
    kinds = ["<section>" + "".join(f"<x-{n}>Part {k} {n}</x-{n}>" for n in range(5000)) + "</section>" for k in range(4)]
    found = texts_of(spark, [(f"https://{host}.example/", page) for host, pages in (("deep", deep), ("wide", wide), ("kinds", kinds)) for page in pages])
    parts = ["\n\n".join(f"Part {k} {n}" for n in range(5000)) for k in range(4)]
    assert found == [f"Deep {k}" for k in range(4)] + parts + parts


def test_shared_headings_stay_and_adverts_within_a_line_go(spark):
    """Made-up pages whose articles all have one heading in common, with and without a marked article."""
    for tag in ("article", "div"):
        pages = [
            f"<div>Site name</div><{tag}><h1>Title {k}</h1><h2>Summary</h2><p>Body {k} <span class='ad'>Buy <span>now</span></span>goes <b>on</b></p></{tag}>"
            for k in range(5)
        ]
        found = texts_of(spark, [(f"https://{tag}.example/", page) for page in pages])
        assert found == [f"Title {k}\n\nSummary\n\nBody {k} goes on" for k in range(5)]
