"""Benchmark passages in documents against a search for every window."""

from __future__ import annotations

import random
import re

import pytest

from adtide.llm import decontamination

_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return _WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(documents, items, length=10):
    wanted = {}
    for i, text in items:
        words = _words(text)
        n = min(length, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            wanted.setdefault(tuple(words[at:at + n]), set()).add(i)
    out = []
    for i, text in documents:
        words, hit, found = _words(text), set(), set()
        for n in {len(w) for w in wanted}:
            for at in range(len(words) - n + 1):
                if tuple(words[at:at + n]) in wanted:
                    hit |= set(range(at, at + n))
                    found |= wanted[tuple(words[at:at + n])]
        out.append((i, len(words), sorted(hit), sorted(str(f) for f in found if f is not None)))
    return sorted(out, key=str)


def _texts():
    """Made-up documents that hold whole items, parts of them, and nearly long enough parts."""
    rng = random.Random(3)
    some = lambda n: [rng.choice("alpha Beta gamma délta epsilon 12 zeta eta theta iota".split()) + str(rng.randrange(40))
                      for _ in range(n)]
    items = [some(rng.randrange(10, 60)) for _ in range(30)] + [some(n) for n in (1, 3, 4, 5, 6, 9)]
    documents = []
    for i in range(150):
        item = rng.choice(items)
        at = rng.randrange(len(item))
        part = item[at:at + rng.choice([8, 9, 10, 11, 30])]
        documents.append(some(rng.randrange(40)) + part * rng.choice([0, 1, 1, 2]) + some(rng.randrange(40)))
    join = lambda words: "".join(w + rng.choice([" ", ", ", "\n", "--", "'"]) for w in words)
    documents = [join(d) for d in documents] + [None, "", " ?! ", join(items[0]).upper(), join(items[0] * 300)]
    items = [join(i) for i in items] + [None, "", "...", join(items[2]), "hapax"]
    return list(enumerate(documents)), [*enumerate(items), (None, join(some(12))), (3, join(some(15)))]


@pytest.mark.parametrize("gram", [1, 5, 10])
def test_matches_search_for_every_window(spark, gram):
    documents, items = _texts()
    documents += [documents[4], (None, documents[5][1])]
    frames = [spark.createDataFrame(rows, f"{i} long, text string").repartition(3)
              for rows, i in ((documents, "doc_id"), (items, "item_id"))]
    found = decontamination.contamination(*frames, gram=gram).collect()
    got = [(r.doc_id, r.n_words, [w for s in r.spans for w in range(s.start, s.stop)], r["items"]) for r in found]
    assert sorted(got, key=str) == _plain(documents, items)
    assert all(a.stop < b.start for r in found for a, b in zip(r.spans, r.spans[1:]))


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "one two", "x")], "doc_id long, text string, items string")
    items = spark.createDataFrame([(1, None)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.contamination(documents, items).collect()] == [(1, 2, [], [])]
    assert [tuple(r) for r in decontamination.contamination(documents, items.limit(0)).collect()] == [(1, 2, [], [])]
    assert decontamination.contamination(documents.limit(0), items).count() == 0
