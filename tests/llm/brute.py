"""Plain single-process versions of the corpus operations, to compare results with."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = " \t\n\x0b\x0c\r"
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def components(nodes, links):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def archive(pages):
    """page_id -> payload bytes, digest, record type, refers_to."""
    first, out = {}, {}
    for page, html in sorted(pages.items()):
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        refers_to = first.setdefault(data, page)
        out[page] = (len(data), digest, "response", None) if refers_to == page else (len(data), digest, "revisit", refers_to)
    return out


def first_lines(texts):
    """doc_id -> lines, dropped lines, digest of the kept text."""
    keys = {d: [x.strip(BLANKS).translate(ASCII_LOWER) for x in (t or "").split("\n")] for d, t in texts.items()}
    holders = defaultdict(set)
    for d, own in keys.items():
        for k in own:
            holders[k].add(d)
    out = {}
    for d, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x, k in zip(lines, keys[d]) if len(k) < 10 or min(holders[k]) == d]
        out[d] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def source_targets(sizes, weights=(5, 2, 1), most=3):
    """source -> target, from source -> size, by sharing again what is over until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, left = {}, float(sum(sizes.values()))
    while True:
        open_ = [s for s in order if s not in capped]
        each = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if each[s] > most * sizes[s] + 1e-9]
        if not over:
            return capped | each
        for s in over:
            capped[s] = float(most * sizes[s])
            left -= capped[s]


def shingles(text, words):
    found = WORD.findall((text or "").translate(ASCII_LOWER))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}


def near_texts(texts, words, percent):
    """doc_id -> size of its set, component."""
    sets = {d: shingles(t, words) for d, t in texts.items()}
    holders, links = defaultdict(list), []
    for d, s in sorted(sets.items()):
        shared = defaultdict(int)
        for x in s:
            for other in holders[x]:
                shared[other] += 1
            holders[x].append(d)
        links += [(d, o) for o, n in shared.items() if 100 * n >= percent * (len(s) + len(sets[o]) - n)]
    group = components(sets, links)
    return {d: (len(s), group[d]) for d, s in sets.items()}


def directions(vectors):
    """id -> unit vector, of vectors that have a direction."""
    out = {}
    for i, v in vectors.items():
        a = np.array([np.nan if x is None else x for x in (v if v is not None else [])], float)
        if len(a) and np.isfinite(a).all() and a.any():
            a = a / np.abs(a).max()
            out[i] = a / np.sqrt((a * a).sum())
    return out


def near_vectors(vectors, labels, cosine):
    """id -> links, component; and all links."""
    unit, links = directions(vectors), []
    for label in {labels[i] for i in unit} - {None}:
        ids = [i for i in unit if labels[i] == label]
        rows = np.array([unit[i] for i in ids])
        a, b = np.nonzero(np.triu(rows @ rows.T >= cosine, 1))
        links += [(ids[x], ids[y]) for x, y in zip(a, b)]
    count = defaultdict(int)
    for pair in links:
        for i in pair:
            count[i] += 1
    group = components(vectors, links)
    return {i: (count[i], group[i]) for i in vectors}, links


def nearest(vectors, queries, k):
    """query -> the k nearest (id, cosine), ties by id."""
    unit = directions(vectors)
    ids = np.array(sorted(unit))
    rows, out = np.array([unit[i] for i in ids]), {}
    for q in queries:
        if q in unit:
            score = (rows * unit[q]).sum(axis=1)
            best = [j for j in np.lexsort((ids, -score)) if ids[j] != q][:k]
            out[q] = [(int(ids[j]), float(score[j])) for j in best]
    return out
