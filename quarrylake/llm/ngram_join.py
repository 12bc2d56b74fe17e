"""Links between texts whose sets of word shingles are nearly equal, found exactly.

Two sets of similar size can differ in a bounded number of shingles only. So if the hash space
is cut into more parts than that, they agree on all shingles of some part. Documents of a band
of sizes that share a whole part form a tile. In a tile, signature bitmaps bound each
overlap from above by bit counts, and the pairs left are settled on the sorted sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrylake.llm.graph import components
from quarrylake.llm.shingles import mixed, shingle_sets
from quarrylake.llm.storage import stored

#: Fewest bits of a signature.
BITS = 1024
#: Documents of a tile that are compared with others at once.
BLOCK = 2048


@lru_cache(maxsize=None)
def band_start(band: int, percent: int) -> int:
    """Smallest set size of a band; sets that may be linked lie in one band or in two neighbours."""
    size = 1
    for _ in range(band):
        size = size * 100 // percent + 1
    return size


@lru_cache(maxsize=None)
def _parts(band: int, percent: int) -> tuple[np.ndarray, int]:
    """Starts of the parts of the hash space for pairs whose smaller set lies in ``band``, and on
    how many parts such a pair agrees at least."""
    largest = band_start(band + 1, percent) - 1
    differ = largest * (100 - percent) // percent
    # parts that are empty by chance say nothing, so there are some more than the fewest
    empty = (differ + 1) * exp(-largest / (differ + 1))
    agree = 1 + (int(empty + 2.5 * sqrt(empty)) if differ > 7 else 0)
    parts = differ + agree
    return np.array([(i << 64) // parts for i in range(parts)], np.uint64), agree


def part_keys(shingles: np.ndarray, band: int, percent: int) -> np.ndarray:
    """Hash of the shingles in each part, with the part and the band.

    Two sets that agree on ``agree`` parts, fewer of them empty, agree on one that isn't. So
    only a set with so many empty parts has keys for them.
    """
    edges, agree = _parts(band, percent)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(1)), dtype=np.uint64)])
    at = np.append(np.searchsorted(shingles, edges), len(shingles))
    keys = mixed(total[at[1:]] - total[at[:-1]] + mixed(edges + np.uint64(band + 1)))
    held = at[1:] > at[:-1]
    return keys[held] if len(held) - held.sum() < agree else keys


def _band_of(size: int, percent: int) -> int:
    band = 0
    while band_start(band + 1, percent) <= size:
        band += 1
    return band


def _signature(shingles: np.ndarray) -> bytes:
    """Bitmap of hashed shingles, of a power of two of bits, at least two for each shingle."""
    bits = np.zeros(max(BITS, 1 << (2 * len(shingles)).bit_length()), bool)
    bits[(mixed(shingles) & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


class Signatures:
    """Bitmaps of a batch of documents, by their width in 64-bit words."""

    def __init__(self, sizes: np.ndarray, bitmaps: list[bytes]):
        self.sizes, words = sizes, [np.frombuffer(b, np.uint64) for b in bitmaps]
        self.widths = np.array([len(w) for w in words], np.int64)
        self.folded = {}
        for width in np.unique(self.widths).tolist():
            use = np.flatnonzero(self.widths >= width)
            place = np.zeros(len(words), np.int64)
            place[use] = np.arange(len(use))
            # the halves of a wider bitmap, laid over each other, are the narrower one
            self.folded[width] = place, np.stack(
                [np.bitwise_or.reduce(words[i].reshape(-1, width), axis=0) for i in use])

    def similar(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether the sets in places ``a`` and ``b``, pair by pair, may be as similar as asked."""
        shared, width = np.empty(len(a), np.int64), np.minimum(self.widths[a], self.widths[b])
        for w, (place, bits) in self.folded.items():
            use = width == w
            if use.any():
                i, j = a[use], b[use]
                shared[use] = overlap_bound(self.sizes[i], bits[place[i]], self.sizes[j], bits[place[j]])
        return _passes(shared, self.sizes[a], self.sizes[b], percent)


SKETCH = "doc long, size long, f long, g long, bits binary, keys array<long>"


def _sketcher(words: int, percent: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands: dict[int, int] = {}
        for batch in batches:
            sizes, prints, bits, keys = [], [], [], []
            for found in shingle_sets(batch.column(1), words):
                n = len(found)
                band = bands.setdefault(n, _band_of(n, percent)) if n else 0
                sizes.append(n)
                prints.append((int(mixed(found).sum(dtype=np.uint64)),
                               int(mixed(found ^ np.uint64(band + 7)).sum(dtype=np.uint64))))
                bits.append(_signature(found))
                keys.append(np.concatenate([part_keys(found, b, percent) for b in {band, max(0, band - 1)}])
                            .view(np.int64) if n else np.empty(0, np.int64))
            prints = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            values = pa.array(np.concatenate([np.empty(0, np.int64), *keys]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                 pa.array(bits, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), values)],
                names=[c.split()[0] for c in SKETCH.split(", ")])
    return sketch


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, doc) in order: each document of a key after the first, with the first."""
    key, first, last = None, None, None
    for batch in batches:
        keys, docs = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(keys):
            continue
        new = np.concatenate([[keys[0] != key], keys[1:] != keys[:-1]])
        heads = np.where(new, np.arange(len(keys)), -1)
        heads = np.maximum.accumulate(heads)
        firsts = np.where(heads >= 0, docs[heads], first if first is not None else 0)
        again = np.concatenate([[keys[0] == key and docs[0] == last], (docs[1:] == docs[:-1]) & ~new[1:]])
        use = ~new & ~again
        yield pa.RecordBatch.from_arrays([pa.array(keys[use]), pa.array(firsts[use]), pa.array(docs[use])],
                                         names=["key", "a", "b"])
        key, first, last = keys[-1], firsts[-1], docs[-1]


def overlap_bound(size: np.ndarray, bits: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Most shingles that two sets, row by row, can share: every bit that only one of their
    signatures has is a shingle that the other set lacks."""
    mine = np.bitwise_count(bits & ~others).sum(axis=1, dtype=np.int64)
    theirs = np.bitwise_count(others & ~bits).sum(axis=1, dtype=np.int64)
    return np.minimum(size - mine, sizes - theirs)


def _passes(shared, size, sizes, percent: int):
    return 100 * shared >= percent * (size + sizes - shared)


def _tiles(percent: int):
    """Pairs of different components, in rows of whole tiles, that the bitmaps can't rule out.

    All tiles of a batch are compared at once: each row with the next, the one after, and so on.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches(([held] if held else []) + ([batch] if batch else [])) if held or batch else None
            if rows is None or not rows.num_rows:
                continue
            rows = rows.combine_chunks()
            tile = np.stack([rows[c].to_numpy() for c in ("key", "i", "j")])
            number = np.concatenate([[0], np.cumsum((tile[:, 1:] != tile[:, :-1]).any(axis=0))])
            # the last tile may go on in the next batch
            whole = int(np.searchsorted(number, number[-1])) if batch else len(number)
            rest = rows.slice(whole).combine_chunks().to_batches()
            held, rows, number = rest[0] if rest else None, rows.slice(0, whole), number[:whole]
            if whole:
                yield _likely(number, rows, percent)
    return compare


def _likely(number: np.ndarray, rows: pa.Table, percent: int) -> pa.RecordBatch:
    doc, size, group, left, right = (rows[c].to_numpy() for c in ("doc", "size", "component", "left", "right"))
    signatures = Signatures(size, rows["bits"].to_pylist())
    found, step = [np.empty((2, 0), np.int64)], 1
    while step < len(number) and (near := number[step:] == number[:-step]).any():
        a = np.flatnonzero(near & (group[step:] != group[:-step])
                           & (left[step:] & right[:-step] | left[:-step] & right[step:]))
        b = a + step
        use = signatures.similar(a, b, percent)
        a, b = a[use], b[use]
        found.append(np.stack([np.minimum(doc[a], doc[b]), np.maximum(doc[a], doc[b])]))
        step += 1
    return pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))), names=["a", "b"])


def _checker(percent: int, exact: bool):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n, m = (batch.column(i).to_numpy() for i in range(4))
            if exact:
                shared = np.array([len(np.intersect1d(x.values.to_numpy(), y.values.to_numpy(), assume_unique=True))
                                   for x, y in zip(batch.column(4), batch.column(5))], np.int64)
                use = _passes(shared, n, m, percent)
            elif len(a):
                both = Signatures(np.concatenate([n, m]), batch.column(4).to_pylist() + batch.column(5).to_pylist())
                use = both.similar(np.arange(len(a)), np.arange(len(a), 2 * len(a)), percent)
            else:
                continue
            yield pa.RecordBatch.from_arrays([pa.array(a[use]), pa.array(b[use])], names=["a", "b"])
    return check


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Pairs with size and ``column`` of either document."""
    one, two = (table.select(F.col("doc").alias(p), F.col("size").alias(f"n{p}"), F.col(column).alias(f"v{p}"))
                for p in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "na", "nb", "va", "vb")


def _likely_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that the bitmaps can't rule out."""
    return stored(_with_both(pairs, sets, "bits").mapInArrow(_checker(percent, False), "a long, b long"), "pairs")


def _linked(likely: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that join what the likely pairs with similar sets join."""
    named = likely.select(F.explode(F.array("a", "b")).alias("doc")).distinct()

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch.column(1), words)]
            ends = np.concatenate([[0], np.cumsum([len(s) for s in found])]).astype(np.int32)
            values = pa.array(np.concatenate([np.empty(0, np.int64), *found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), values)], names=["doc", "size", "shingles"])

    exact = stored(texts.join(named, "doc", "left_semi")
                   .mapInArrow(shingled, "doc long, size long, shingles array<long>"), "sets")
    similar = lambda pairs: stored(_with_both(pairs, exact, "shingles").mapInArrow(
        _checker(percent, True), "a long, b long"), "links")
    # whole sets travel with each pair, so a document first meets one other only; of its further
    # pairs, those that would join nothing new are left out
    first = similar(likely.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"))
    return first.unionByName(similar(_apart(likely, components(first))))


def _apart(pairs: DataFrame, group: DataFrame) -> DataFrame:
    """Pairs whose documents lie in different components."""
    one, two = (group.select(F.col("node").alias(p), F.col("component").alias(f"c{p}")) for p in "ab")
    return pairs.join(one, "a", "left").join(two, "b", "left") \
        .where(F.coalesce("ca", "a") != F.coalesce("cb", "b")).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """For every document its set's size and its component of near-duplicates.

    A document's set holds its distinct shingles of ``words`` words, A to Z in lower case; one
    with fewer words has its whole sequence as one. Two documents are linked if 100 times the
    size of their sets' intersection is at least ``percent`` times that of their union. No link
    is missed. Returns (doc, size, component), component being the smallest id reachable by
    links. Texts that are null or without words are linked with nothing. Ids are whole numbers;
    rows with a null id are left out, and repeated ids count as linked. An empty table gives an
    empty table.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketches = stored(texts.mapInArrow(_sketcher(words, percent), SKETCH), "sketches")
    # equal sets are one class from here on, named by its smallest document
    member = F.min("doc").alias("first")
    classes = stored(sketches.where("size > 0").groupBy("f", "g", "size").agg(member), "classes")
    firsts = sketches.where("size > 0").join(classes.select(F.col("first").alias("doc")).distinct(), "doc", "left_semi")
    sets = firsts.select("doc", "size", "bits")
    keyed = firsts.select(F.explode("keys").alias("key"), "doc").repartition("key").sortWithinPartitions("key", "doc")
    stars = stored(keyed.mapInArrow(_stars, "key long, a long, b long"), "stars")
    links = _linked(_likely_pairs(stars.select("a", "b").distinct(), sets, percent), texts, words, percent)
    # a tile whose documents aren't all linked by way of its first is compared throughout
    group = components(links)
    left = (stars.join(group, F.col("b") == F.col("node"), "left")
            .select("key", F.col("b").alias("doc"), F.coalesce("component", "b").alias("component")))
    open_tiles = (left.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.count("*").alias("held"))
                  .where("low < high").select("key", F.ceil(F.col("held") / BLOCK).alias("blocks")))
    tiles = (left.join(open_tiles, "key").join(sets, "doc")
             .withColumn("block", F.pmod(F.xxhash64("doc"), "blocks"))
             .withColumn("peer", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("key", F.least("block", "peer").alias("i"), F.greatest("block", "peer").alias("j"),
                     (F.col("block") <= F.col("peer")).alias("left"),
                     (F.col("block") >= F.col("peer")).alias("right"), "doc", "size", "component", "bits")
             .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j"))
    more = tiles.mapInArrow(_tiles(percent), "a long, b long").distinct()
    links = links.unionByName(_linked(_likely_pairs(more, sets, percent), texts, words, percent))
    joined = classes.join(components(links), F.col("first") == F.col("node"), "left").select(
        "f", "g", "size", F.coalesce("component", "first").alias("component"))
    return (sketches.select("doc", "size", "f", "g").join(joined, ["f", "g", "size"], "left")
            .select("doc", "size", F.coalesce("component", "doc").alias("component")))
