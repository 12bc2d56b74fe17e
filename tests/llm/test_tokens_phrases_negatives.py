"""Byte-level tokens, collocations and hard negatives against plain versions, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from quarrylake.llm import byte_pairs, collocations, negatives, queries

ODD = [None, "", " ", "\n\n  x", "a" * 5000, "ab" * 3001 + "a", "x" + " " * 700 + "y", "1" * 999, "=" * 1500 + "\n",
       "<|endoftext|> it's DON'T we'll", "½ ² Ⅷ", "\x1c\x1d .\x85a\xa0 b c　", "语言模型" * 300, "👩‍👩‍👧‍👦 é é İstanbul",
       "\ttab\r\n end ", "ʼs'sS 'S"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_RANKS)


@pytest.fixture(scope="module")
def library(ranks):
    own = byte_pairs.BytePairs.from_file(ranks).ranks
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=own, special_tokens={})


def test_tokens_equal_the_library(spark, ranks, library):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices("aeinst '.,;-\n\t1é漢\x1f", k=rng.randint(1, 400))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "clash", "x") for i, t in enumerate(texts)], "doc long, text string, ids string, `a.b` string")
    coded = byte_pairs.encode_documents(docs, ranks)
    assert coded.columns == ["doc", "a.b", "ids", "decoded"]
    for r in coded.withColumn("back", byte_pairs.decode_ids(F.col("ids"), ranks)).collect():
        text = texts[r["doc"]] or ""
        assert memoryview(bytes(r["ids"])).cast("I").tolist() == library.encode_ordinary(text), repr(text)[:60]
        assert bytes(r["decoded"]).decode() == text and r["back"] == r["decoded"]
    assert byte_pairs.encode_documents(docs.limit(0), ranks).count() == 0


def test_tree_equals_merging_at_once(ranks):
    """Unsplit bytes of few letters, whose tokens depend on far neighbours."""
    coder, rng = byte_pairs.BytePairs.from_file(ranks), random.Random(9)
    for letters in (b"a", b"ab", b"aeinst", b" \n", bytes(range(256))):
        for size in (129, 500, 3000):
            text = bytes(rng.choices(letters, k=size))
            assert coder.tree(text) == coder._merge_many(text) == coder._merge_few(text)


def plain_phrases(docs, longest=3, least=10, top=2000, inside=50):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in held.items():
            cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            around = [b for q, b in held.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if all(100 * b < inside * a for b in around):
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], start=1)]
    return sorted(out)


@pytest.mark.parametrize("longest, least", [(3, 10), (4, 3), (2, 2)])
def test_phrases(spark, longest, least):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdé'", k=2)) for _ in range(30)] + ["New", "new", "York", "\xa0", "x\x1fy"]
    line = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for _ in range(n))
    shared = line(80)
    docs = [(line(rng.choice([1, 5, 200])), rng.choice(["aa", "bb", None, ""])) for _ in range(60)]
    docs += [(shared + line(3), "aa") for _ in range(30)] + [("no no " * 4000, "bb"), (None, "aa"), ("", None), (" .,", "cc")]
    rows = spark.createDataFrame(docs, "text string, lang string").withColumn("chunk", F.lit(1)).repartition(3)
    found = collocations.mine_phrases(rows, longest, least, top=300)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_phrases(docs, longest, least, top=300)


def test_no_phrases_in_an_empty_table(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_long_texts_are_chunked_whole(monkeypatch, spark):
    """Steps smaller than most texts give the same counts."""
    monkeypatch.setattr(collocations, "BYTES", 300)
    import pyarrow as pa
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcdefgh", k=n)) for n in (3, 900, 1, 40, 40, 0)]
    batch = pa.RecordBatch.from_pydict({"lang": ["x"] * 6, "text": texts})
    chunks = list(collocations._chunker(2)(iter([batch, batch])))
    assert sum(sum(c["own"].to_pylist()) for c in chunks) == 2 * sum(len(t.split()) + 1 for t in texts)


def plain_negatives(vectors, labels, anchors, positives, negatives_, low=50, high=95):
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors.items()
             if v is not None and labels[i] is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a in sorted(set(anchors) & set(whole)):
        score = {i: sum(x * y for x, y in zip(whole[a], v)) for i, v in whole.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if labels[i] == labels[a]][:positives]:
            fits = [i for i in best if labels[i] != labels[a] and low * score[p] <= 100 * score[i] <= high * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:negatives_], start=1)]
    return out


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 70)
    monkeypatch.setattr(negatives, "TILE", 40)
    rng = np.random.default_rng(7)
    middle = rng.normal(size=(6, 37))
    vectors = {i: (middle[i % 6] * 0.4 + rng.normal(size=37) * 0.5).tolist() for i in range(300)}
    vectors |= {i: vectors[5] for i in range(300, 340)}
    vectors |= {340: None, 350: [float("nan")] * 37, 360: [None] * 37, 370: [0.0] * 37, 380: vectors[0]}
    labels = {i: None if i in (10, 380) else i % 4 for i in vectors}
    rows = spark.createDataFrame([(i, v, labels[i]) for i, v in vectors.items()] * 2,
                                 "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("clash"))
    got = negatives.hard_negatives(rows, rows.where("vec_id % 10 = 0"))
    want = plain_negatives(vectors, labels, [i for i in vectors if i % 10 == 0], 5, 3)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 100
    assert negatives.hard_negatives(rows.limit(0), rows.limit(0)).count() == 0


def test_products_are_exact():
    rng = np.random.default_rng(3)
    for shape in ((1, 1, 1), (70, 65, 131), (33, 64, 257), (200, 3, 40)):
        for most in (300, 1 << 27):
            a, b = rng.integers(-most, most, shape[:2]), rng.integers(-most, most, shape[1:])
            assert (negatives.product(a, b) == a @ b).all()
