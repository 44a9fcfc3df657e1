"""Token alignment against a pair-by-pair version on made-up texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterflow.llm.alignment import Aligner, align_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def token_ends(text):
    """(id, end in bytes) of both tokenizers' tokens, or none where they change the text."""
    coder = Tokenizer.from_file(PATHS[0])
    coder.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=PATHS[1])
    found = [], []
    ids = coder.encode(" " + text, add_special_tokens=False).ids
    plain = "".join(chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b else "" for b in range(256))
    others = [b for b in range(256) if chr(b) not in plain]
    size = lambda token: sum(1 for c in token if c in plain or ord(c) - 256 < len(others))
    at = 0
    for k in ids:
        at += size(coder.id_to_token(k))
        found[0].append((k, at))
    data = b""
    for k in pieces.encode(text):
        piece = pieces.id_to_piece(k)
        data += bytes([int(piece[3:5], 16)]) if pieces.is_byte(k) else piece.replace("▁", " ").encode()
        found[1].append((k, len(data)))
    return found if text and data == (" " + text).encode() else ([], [])


def plain_alignment(texts):
    linked, pair_docs, written = [], Counter(), []
    for text in texts:
        a, b = token_ends(text or "")
        common = sorted({e for _, e in a} & {e for _, e in b})
        groups = defaultdict(lambda: ([], []))
        for side, tokens in enumerate((a, b)):
            for k, end in tokens:
                groups[next(c for c in common if c >= end)][side].append(k)
        groups = [groups[c] for c in common]
        linked.append([(x, y) for g in groups for x in g[0] for y in g[1]])
        pair_docs.update(set(linked[-1]))
        form = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        written.append((len(a), len(b), len(groups), hashlib.sha256(form.encode()).digest() if a else None))
    best = defaultdict(int)
    for (x, _), n in pair_docs.items():
        best[x] = max(best[x], n)
    return [
        (n_a, n_b, n_groups, len(links), sum(pair_docs[p] == best[p[0]] for p in links), sum(pair_docs[p] for p in links), digest)
        for links, (n_a, n_b, n_groups, digest) in zip(linked, written)
    ]


def test_alignment_equals_a_plain_version(spark):
    rng = random.Random(2)
    pool = ["Tokenizer", "naïve", "unbelievable", "📈", "12345", "the", "the", "日本語", "  ", "\n\n", "<|endoftext|>", "<s>", "état", "xqzj", "don't", "é"]
    texts = [" ".join(rng.choices(pool, k=rng.randint(1, 30))) for _ in range(40)]
    texts += [texts[0]] * 3 + [None, None, "", " ", "▁ changed", "\x00", "=" * 3000, "é" * 500, "a" * 2001]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, copies int").repartition(5)
    found = {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"] and bytes(r["groups_sha256"]))
             for r in align_tokenizers(docs, *PATHS).collect()}
    assert found == dict(enumerate(plain_alignment(texts)))


def test_rows_without_id_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "two words")] * 3 + [(1, "two words")], "doc_id long, text string")
    assert {tuple(r)[:-1] for r in align_tokenizers(docs, *PATHS).collect()} == {(None, 2, 2, 2, 2, 2, 8), (1, 2, 2, 2, 2, 2, 8)}
    assert align_tokenizers(docs.where("false"), *PATHS).count() == 0


def test_a_word_is_encoded_once(monkeypatch):
    found, encoded = Aligner(*PATHS), []
    for coder in found.coders:
        monkeypatch.setattr(coder, "encode", lambda words, encode=coder.encode: encoded.extend(words) or encode(words))
    first = found.align_texts(["to be or not to be", "not  to\n be "])
    again = found.align_texts(["to be or not to be"])
    assert Counter(encoded) == dict.fromkeys(["to", "be", "or", "not", " to\n be "], 2)
    assert again["groups_sha256"] == first["groups_sha256"][:1] and again["n_links"][0] == first["n_links"][0] == 6


def test_white_space_between_words():
    rng = random.Random(3)
    pool = [" ", " ", "  ", "\n", " \n", "\t", "\x1c", "\u3000", "a", "the", "'s", "12", "!", "▁", "é"]
    texts = ["".join(rng.choices(pool, k=rng.randint(10, 80))) for _ in range(25)]
    found = Aligner(*PATHS).align_texts(texts)
    assert list(zip(*(found[n] for n in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")))) == [(*t[:4], t[6]) for t in plain_alignment(texts)]
