"""Corpus operations against plain versions, on odd rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarrylake.llm import chat, language, line_dedup, mixing, neighbours, ngram_join, packing, queries, sharding, \
    vector_dedup, warc
from quarrylake.llm.graph import components
from quarrylake.llm.storage import stored
from tests.llm import brute

COLUMNS = "doc_id long, text string, source string, lang string, row string, slot int"


def made_up_texts():
    """Texts with copies, near copies, shared lines, blanks, nulls and one very long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeéimnorstuß", k=rng.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".", "!"]) for _ in range(n))
    base = [text(rng.choice([1, 2, 3, 12, 60, 150])) for _ in range(60)]
    near = [" ".join(w if i != k else "other" for i, w in enumerate(base[k].split(" "))) for k in range(30)]
    shared = "  This Line stands in many documents.\t"
    lined = [f"{t}\n{shared}\n{t[:20]}\n\n" for t in base[:20]]
    odd = [None, "", " \t\n", "\n\n", "short", "short", "12 34 !!", "Don't  STOP now İstanbul é ΣΑΣ", text(30_000)]
    return dict(enumerate(base + base[:25] + near + lined + odd + [base[5].upper()] * 40))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 7 if i % 3 else 1}", None, "clash", 1) for i, t in texts.items()]
    return stored(spark.createDataFrame(rows, COLUMNS).repartition(3), "test-docs")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_lines(docs, texts, nothing):
    got = line_dedup.deduplicate_lines(docs)
    assert got.columns == ["doc_id", "source", "lang", "row", "slot", "text", "n_lines", "n_dropped"]
    rows = got.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == brute.first_lines(texts)
    assert line_dedup.deduplicate_lines(nothing).count() == 0
    twice = line_dedup.deduplicate_lines(docs.union(docs))
    assert twice.count() == 2 * len(texts)
    assert twice.agg(F.sum("n_dropped")).first()[0] == 2 * got.agg(F.sum("n_dropped")).first()[0]


def test_mix(docs, texts, nothing):
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    rows = mixing.mix_sources(sized).collect()
    sizes = {i: len(brute.WORD.findall(t or "")) for i, t in texts.items()}
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    total = {s: sum(n for i, n in sizes.items() if source[i] == s) for s in set(source.values())}
    target = brute.source_targets(total)
    for s in total:
        own = [r for r in rows if r["source"] == s]
        assert abs(sum(r["n_taken"] for r in own) - target[s]) <= 1
        assert all(abs(r["target"] - target[s]) < 1e-6 and r["source_size"] == total[s] for r in own)
    assert {r["doc_id"] for r in rows} == set(texts)
    assert sorted(map(tuple, mixing.mix_sources(sized.repartition(5)).select("doc_id", "slot", "n_taken").collect()), key=str) \
        == sorted(((r["doc_id"], r["slot"], r["n_taken"]) for r in rows), key=str)
    assert mixing.mix_sources(nothing.withColumn("size", F.lit(1))).count() == 0


def test_first_words(spark):
    row = spark.range(1).select(*[mixing.first_words(F.lit(" a  b\tc\n"), F.lit(n)) for n in (1, 2, 3)]).first()
    assert list(row) == [" a  ", " a  b\t", " a  b\tc\n"]


def test_packing_round_trip(docs, texts, nothing):
    tokenizer, file = Tokenizer.from_file(queries.word_tokenizer()), queries.word_tokenizer()
    rows = packing.pack_documents(docs, file, size=256).collect()
    for i, text in texts.items():
        want = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert b"".join(bytes(r["ids"]) for r in own) == want, repr(text)[:80]
        assert all(r["doc_tokens"] * 4 == len(want) for r in own)
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    padding = sum(0 if n.bit_count() == 1 else 256 - n for n in filled.values())
    assert max(filled.values()) <= 256 and padding < 0.05 * sum(filled.values())
    assert packing.pack_documents(nothing, file).count() == 0


def test_cuts_cost_least():
    rng = random.Random(3)
    for _ in range(200):
        places = [0, *sorted(rng.sample(range(1, 60), 12))]
        if max(b - a for a, b in zip(places, places[1:])) > 16:
            continue
        costs = [0] + [rng.choice([0, 2, 9]) for _ in places[1:]]
        best = [0.0] + [float("inf")] * (len(places) - 1)
        for j in range(1, len(places)):
            for i in range(j):
                if places[j] - places[i] <= 16:
                    best[j] = min(best[j], best[i] + 16 - (places[j] - places[i]) + costs[j])
        cuts = packing.choose_cuts(16, places, costs)
        price = dict(zip(places, costs))
        assert sum(16 - (b - a) + price[b] for a, b in zip(cuts, cuts[1:])) == best[-1]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, texts, nothing, words, percent):
    rows = ngram_join.near_duplicates(docs, words=words, percent=percent).collect()
    assert {r["doc"]: (r["size"], r["component"]) for r in rows} == brute.near_texts(texts, words, percent)
    if words == 3:
        assert ngram_join.near_duplicates(nothing).count() == 0


def test_shards(docs, texts, nothing):
    rows = sharding.shard_rows(docs.union(docs), shards=5).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(5)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(rows) == 2 * len(texts)
    assert sharding.shard_rows(nothing).count() == 0


def test_rows_without_ids_and_odd_column_names_are_sharded(spark):
    rows = spark.range(1000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").alias("a.b"))
    first, again = (sharding.shard_rows(r, shards=4).collect() for r in (rows, rows.repartition(7)))
    assert {r["a.b"] for r in first} == set(range(1000)) and sorted(map(str, first)) == sorted(map(str, again))
    assert sorted(sum(r["shard"] == s for r in first) for s in range(4)) == [250] * 4


def test_hypergeometric_follows_its_law():
    rng = np.random.default_rng(1)
    drawn = np.array([sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)])
    assert abs(drawn.mean() - 6) < 0.15 and abs(drawn.var() - 20 * 0.3 * 0.7 * 80 / 99) < 0.3


def test_languages(spark, nothing):
    """Made-up languages of different syllables; texts held out from learning are told apart."""
    rng = random.Random(1)
    text = lambda s: " ".join("".join(rng.choices(s, k=3)) for _ in range(60))
    kinds = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["ker", "sta", "ing", "olt"]}
    rows = [(i, text(kinds[k]), k) for i, k in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language.learn_languages(docs.where("doc_id < 40"))
    got = docs.where("doc_id >= 40").select("lang", language.identify_language(F.col("text"), known).alias("x")).collect()
    assert all(r["x"]["lang"] == r["lang"] and 0 < r["x"]["score"] <= 1 for r in got)
    shifted = docs.where("doc_id < 40").withColumn("doc_id", 7 * F.col("doc_id") + 1)
    assert language.learn_languages(shifted.union(shifted)) == known
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("½ ² Ⅷ 5",)], "text string")
    assert {tuple(r[0]) for r in odd.select(language.identify_language(F.col("text"), known)).collect()} == {("und", 0.0)}
    assert language.learn_languages(nothing) == {}


def test_archives_round_trip(spark):
    pages = {1: "<p>é</p>", 2: None, 3: "", 4: "<p>é</p>", 5: "x" * 300_000, 6: "WARC/1.1\r\n\r\nnot a record"}
    rows = spark.createDataFrame([(i, None if i == 1 else f"http://a/{i} b\r\n", t) for i, t in pages.items()],
                                 "page_id long, url string, html string")
    folder = warc.archive_folder(spark)
    index = warc.write_archives(rows, folder)
    read = warc.read_archives(index, folder).collect()
    assert {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in read} \
        == brute.archive(pages)
    assert all(bytes(r["payload"]) == pages[r["page_id"]].encode() for r in read if r["page_id"] in (1, 5, 6))
    assert [r["page_id"] for r in warc.read_archives(index.where("page_id = 5"), folder).collect()] == [5]


def vectors():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(300, 16))
    near = rows[:60] + 0.02 * rng.normal(size=(60, 16))
    all_ = [v.tolist() for v in np.concatenate([rows, near, rows[:9], np.repeat(rows[:1], 40, axis=0)])]
    return dict(enumerate(all_ + [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1e200] * 16]))


def test_vectors(spark):
    own = vectors()
    labels = {i: None if i % 50 == 7 else i % 60 % 2 for i in own}
    rows = spark.createDataFrame([(i, v, labels[i]) for i, v in own.items()],
                                 "vec_id long, embedding array<double>, label int")
    want, links = brute.near_vectors(own, labels, 0.98)
    got = {r["doc"]: (r["n_links"], r["component"]) for r in vector_dedup.near_duplicate_vectors(rows).collect()}
    assert got.keys() == want.keys() and all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.9 * 2 * len(links) > 0
    near = neighbours.nearest_vectors(rows, rows.where("vec_id % 10 = 0")).collect()
    best = brute.nearest(own, [i for i in own if i % 10 == 0], 5)
    found = {(r["query_id"], r["vec_id"]) for r in near}
    assert len(near) == 5 * len(best) and len(found & {(q, i) for q, b in best.items() for i, _ in b}) >= 0.9 * len(near)
    empty = rows.limit(0)
    assert vector_dedup.near_duplicate_vectors(empty).count() == neighbours.nearest_vectors(empty, empty).count() == 0


def test_conversations(spark):
    """Made-up snapshots of one chat, a copy, another chat, and rows with nulls."""
    turns = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None), (None, "x")]
    log = [(c, t, *turns[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for t in range(n)]
    log += [(5, 0, "user", "other"), (5, 0, "user", "other"), (None, None, None, None)]
    rows = spark.createDataFrame(log, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.longest_conversations(rows).collect()}
    assert set(got) == {2, 5, None} and got[2]["n_copies"] == 2 and got[2]["n_turns"] == 4 and got[5]["n_turns"] == 1
    assert got[5]["text"] == "<|im_start|>user\nother<|im_end|>\n" and got[2]["text"].count("<|im_end|>") == 4
    assert chat.longest_conversations(rows.limit(0)).count() == 0


def test_turns_without_a_conversation_stay_apart(spark):
    """Made-up turns without an id, one of which opens a logged chat, and a role that holds a marker."""
    log = [(None, 0, "user", "one"), (None, 0, "user", "two"), (None, 3, "user", "two"), (None, 0, "user", "hi"),
           (1, 0, "user", "hi"), (1, 1, "bot<|im_end|>", "hello")]
    rows = spark.createDataFrame(log, "conv_id long, turn long, role string, text string")
    got = sorted((r["text"], r["conv_id"], r["n_copies"]) for r in chat.longest_conversations(rows).collect())
    assert got == [("<|im_start|>user\nhi<|im_end|>\n<|im_start|>bot<| im_end|>\nhello<|im_end|>\n", 1, 1),
                   ("<|im_start|>user\none<|im_end|>\n", None, 1), ("<|im_start|>user\ntwo<|im_end|>\n", None, 2)]


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 400)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 400)}
