"""Text operators against the tokenizer's own library and brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adtide.llm import (
    key_filter,
    bpe,
    mixing,
    near_texts,
    quality,
    sharding,
    token_counts,
    token_files,
    toxicity,
    transducer,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, id string"


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["sun", "moon", "star", "sky", "sea", "land"]) + str(rng.randrange(90))
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: odd texts, copies, near copies, a hot source and clashing columns."""
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "<|endoftext|> x<|startoftext|>", "don't I'LL 'tis ''s", "日本語" * 50,
             "ΑΣ İ é ́", "x" * 9000, "tab\x1csep", words(rng, 6000)]
    base = [words(rng, rng.randrange(20, 300)) for _ in range(60)]
    texts += base + base[:10] * 3
    for text in base[:30]:  # one word changed, once near the similarity limit
        parts = text.split()
        parts[len(parts) // 2] = "changed"
        texts.append(" ".join(parts))
    return [(i, t, rng.choice(["en", "de", None]), "hot" if i % 3 else rng.choice(["a", "b", None]),
             len(t or ""), "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ids(rows, vocabulary_path) -> list[list[int]]:
    library = Tokenizer.from_file(vocabulary_path)
    return [e.ids for e in library.encode_batch([r[1] or "" for r in rows], add_special_tokens=False)]


def test_token_counts(documents, rows, ids, vocabulary_path):
    found = {r[0]: tuple(r)[1:] for r in token_counts.count_tokens(documents, vocabulary_path).collect()}
    assert found == {r[0]: (len((r[1] or "").encode()), len(i), len(i) > 2048)
                     for r, i in zip(rows, ids, strict=True)}


def test_round_trip(documents, rows, ids, vocabulary_path):
    library = Tokenizer.from_file(vocabulary_path)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r[0]: tuple(r)[1:] for r in transducer.round_trip(documents, vocabulary_path).collect()}
    assert found == {
        r[0]: (len(i), digest(" ".join(map(str, i))), digest(library.decode(i, skip_special_tokens=False)))
        for r, i in zip(rows, ids, strict=True)}


def test_windows_give_the_same_tokens(vocabulary_path):
    vocabulary = bpe.read_vocabulary(vocabulary_path)
    library = Tokenizer.from_file(vocabulary_path)
    rng = random.Random(5)
    long = ["".join(rng.choice(["the", "in", "tion", "er", "a", "x"]) for _ in range(6000)), "th" * 4000]
    found = transducer.Encoder(vocabulary, block=64).encode([w.encode() for w in long])
    assert [f.tolist() for f in found] == [library.encode(w, add_special_tokens=False).ids for w in long]


def test_token_files(documents, rows, ids, vocabulary_path, out_root):
    files = token_files.write_tokens(documents, vocabulary_path, 1, length=64, rows=4,
                                     folder=f"file://{out_root}/tokens")
    start, wanted = 0, {}
    for r, i in zip(rows, ids, strict=True):
        i = np.array([*i, 1], "<u4")
        wanted[r[0]] = (start, len(i), zlib.crc32(i.tobytes()))
        start += len(i)
    assert {r[0]: tuple(r)[1:] for r in token_files.read_digests(files).collect()} == wanted
    first = token_files.TokenFile(files.orderBy("part").first()["path"])
    sequence, mask = first.sequence(1)
    assert len(sequence) == 64 and mask.all() and not sequence.flags.owndata


def test_near_duplicates(documents, rows):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = near_texts.near_duplicates(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_crowd_of_near_copies(spark):
    """A made-up text and 3000 copies, each edited in a place of its own: the copies are similar
    to the text and not to each other."""
    rng = random.Random(6)
    base = [f"w{i}" for i in range(180)]
    texts = [" ".join(base)]
    for i in range(3000):
        copy = base.copy()
        for at in rng.sample(range(5, 175, 6), 4):
            copy[at] = f"edit{i}"
        texts.append(" ".join(copy))
    documents = spark.createDataFrame([(5000 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_texts.near_duplicates(documents.repartition(4))
    assert found.select("component_id").distinct().count() == 1
    assert found.filter("kept").count() == 1


def test_mix(documents, rows):
    found = mixing.mix(documents, [5, 2, 1]).collect()
    source, taken, sizes = {r[0]: r[3] for r in rows}, defaultdict(int), defaultdict(int)
    for r in found:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        sizes[source[r.doc_id]] += r["size"]
    targets = {source[r.doc_id]: r.target for r in found}
    assert all(abs(taken[s] - t) < 1 and t <= 3 * sizes[s] for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert sorted(found) == sorted(mixing.mix(documents.repartition(5), [5, 2, 1]).collect())


def test_mix_weights(spark):
    """Three sources by weight 5, 2 and 1; the scarce one stops at three times its size."""
    sizes = {"a": 30, "b": 400, "c": 300, None: 270}
    rows = [(f"{s}{i}", "w " * 10, s) for s, n in sizes.items() for i in range(n // 10)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id string, text string, source string"), [5, 2, 1]).collect()
    source = {r[0]: r[2] for r in rows}
    # 1000 words: a takes 90, and b, c and null share 910 by 2, 1 and 5.
    wanted = {"a": 90, "b": 910 / 4, "c": 910 / 8, None: 910 * 5 / 8}
    assert {source[r.doc_id]: r.target for r in found} == pytest.approx(wanted)
    taken = defaultdict(int)
    for r in found:
        taken[source[r.doc_id]] += r.taken
    assert taken == pytest.approx(wanted, abs=1)


def test_shards_hold_sizes_checksums_and_copies(spark):
    """Copies of a text differ in source, and long source names start alike."""
    rng = random.Random(6)
    texts = [words(rng, rng.randrange(5, 60)) + "é" for _ in range(3000)] + [None]
    rows = [(i, texts[i % 3001] if i < 5000 else texts[rng.randrange(1000)], f"a long name {rng.randrange(4)}")
            for i in range(6000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    found = sharding.shards(documents, {"source": sharding.text_order(documents["source"])}, 8).collect()
    data = {i: (t or "").encode() for i, t, _ in rows}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in found} == {
        i: (len(b) + 1, zlib.crc32(b)) for i, b in data.items()}
    held, sizes = defaultdict(set), defaultdict(int)
    for r in found:
        held[data[r.doc_id]].add(r.shard)
        sizes[r.shard] += r["size"]
    assert all(len(s) == 1 for s in held.values())
    assert max(sizes.values()) < 1.02 * min(sizes.values())


def test_quality_reads_the_end_of_a_text():
    fresh = " ".join(f"w{i}" for i in range(200))
    votes = [v for v, _ in quality.describe([fresh + " a b c d e" * 20, fresh])]
    seen = 1 << list(quality.LABELLERS).index("words seen before")
    assert quality.LABELLERS["words seen before"] == 0.5 and not votes[1] & seen
    assert next(iter(quality.describe(["x y z " * 20 + fresh[:300] + " a b c d e" * 40])))[0] & seen


def test_only_rows_with_a_wanted_key_remain(spark):
    rows = spark.range(5000).selectExpr("id", "cast(id as string) bucket", "id bitmap")
    wanted = spark.createDataFrame([(i,) for i in [*range(0, 6000, 7), None]], "id long")
    found = key_filter.with_key(rows, wanted)
    assert sorted(r.id for r in found.collect()) == list(range(0, 5000, 7)) and found.columns == rows.columns


def test_sample_is_the_same_in_every_run(spark):
    rows = spark.range(20_000)
    one = key_filter.smallest_hashes(rows, 300, "id").collect()
    assert len(one) == 300 and one == key_filter.smallest_hashes(rows.repartition(7), 300, "id").collect()
    assert key_filter.smallest_hashes(rows.limit(5), 300, "id").count() == 5


def test_shards(documents, rows):
    found = sharding.shards(documents, {"length": F.col("n_chars"),
                                        "lang": sharding.text_order(documents["lang"])}, 5).collect()
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert len(found) == len(rows) and len(slots) == 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    longest = max(len((r[1] or "").encode()) for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * longest


def test_toxicity(spark):
    """Insults here are made up for the test."""
    rng = random.Random(1)
    texts = [words(rng, 60) + (" grobblet snarfwit " + words(rng, 9) + " grobblet") * (i % 4 == 0)
             for i in range(400)] + [None, ""]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.scores(documents, labels).collect()}
    assert sum(found[i] == (i % 4 == 0) for i in range(300, 400)) >= 97
    assert found[400] == found[401] == 0
    alone = toxicity.scores(documents, labels.filter("toxic = 0")).agg(F.max("score")).first()[0]
    assert alone == 0


def test_toxicity_with_wrong_labels():
    """Insults here are made up for the test, and so are the wrong labels."""
    rng = random.Random(4)
    toxic = [words(rng, 60) + " grobblet snarfwit " + words(rng, 9) + " grobblet" for _ in range(200)]
    ordinary = [words(rng, 70) for _ in range(600)]
    distance, model = toxicity.train(toxic[:140] + ordinary[:3], ordinary[3:500] + toxic[140:150])
    assert (model(distance.features(toxic[150:])) >= 0.7).sum() >= 48
    assert (model(distance.features(ordinary[500:])) >= 0.7).sum() <= 2


def test_quality(spark):
    rng = random.Random(2)
    texts = [words(rng, 80) for _ in range(300)]
    texts += [" ".join(w + "###" for w in words(rng, 80).split()) for _ in range(20)]
    texts += [" ".join([w] * 12) + "." for w in words(rng, 20).split()] + [None, " "]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in quality.scores(documents).collect()}
    assert sum(kept[i] for i in range(300)) >= 298
    assert not any(kept[i] for i in range(300, len(texts)))


def test_empty_tables(documents, vocabulary_path):
    none = documents.limit(0)
    labels = none.selectExpr("doc_id", "1 AS toxic")
    files = token_files.write_tokens(none, vocabulary_path, 1)
    for found in (token_counts.count_tokens(none, vocabulary_path), token_files.read_digests(files),
                  transducer.round_trip(none, vocabulary_path), near_texts.near_duplicates(none),
                  mixing.mix(none, [5, 2, 1]), toxicity.scores(none, labels), quality.scores(none),
                  sharding.shards(none, {"length": F.col("n_chars")}, 8)):
        assert found.count() == 0 and found.columns[0] == "doc_id"


def test_a_batch_is_encoded_in_runs(spark, vocabulary_path):
    """Texts of one batch that are too long together to be encoded at once keep their own ids."""
    texts = ["sun moon " * 40_000, "star", "sea " * 60_000 + "sky", None, "earth"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.ids for r in transducer.round_trip(rows, vocabulary_path, keep_ids=True).collect()}
    encoder = Tokenizer.from_file(vocabulary_path)
    assert found == {i: encoder.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_a_vocabulary_holds_its_merges_once(vocabulary_path):
    """Every task has a copy of the vocabulary, and the library's own form is the largest part of it."""
    vocabulary = bpe.read_vocabulary(vocabulary_path)
    assert vocabulary.steps.get_vocab_size() == 0
    assert len(list(vocabulary.pair_texts())) == len(vocabulary.made)
