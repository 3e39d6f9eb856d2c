"""Text quality from overlapping heuristics, without labels.

Heuristic labellers vote on every document. Expectation-maximisation estimates how often each
is right from how they agree, and what each combination of votes means. Those posterior labels
train a linear scorer on hashed word shapes, which also judges texts that no labeller knows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.llm.key_filter import smallest_hashes
from adtide.llm.linear import Logistic
from adtide.llm.words import batches, split
from adtide.session import run_dir, write_parquet

BUCKETS = 256
_RUNS = re.compile(r"(.)\1+")
_SHAPES = ((re.compile(r"[^\W\d_]+"), lambda m: "a" if m[0].islower() else "A" if m[0].isupper() else "Aa"),
           (re.compile(r"\d+"), lambda m: "0"))

#: Per labeller, the share of words from which on it calls a text bad. Below it, and for texts
#: under ten words, it abstains: what one labeller doesn't see says little about the others.
LABELLERS = {"same word again": 0.10, "symbols": 0.20, "capitals": 0.40, "exclamations": 0.40,
             "separators": 0.20, "words seen before": 0.50}


def shape(word: str) -> str:
    """The word's form: runs of letters by case, digits, and other characters as they are."""
    for pattern, form in _SHAPES:
        word = pattern.sub(form, word)
    return _RUNS.sub(r"\1\1", word)[:12]


def _about(word: bytes) -> tuple[int, float, float, float, float]:
    """A word's bucket, and whether it has symbols, capitals, exclamations, or separates."""
    text = word.decode("utf-8", "replace")
    bucket = xxhash.xxh3_64_intdigest(shape(text)) % (BUCKETS - 1) + 1
    letters = any(map(str.isalpha, text))
    return (bucket, any(c in text for c in "#&%*$@^~<>{}=_\\"), len(text) > 1 and text.isupper(),
            "!" in text, not letters and not any(map(str.isdigit, text)))


def describe(texts: Iterable[str | None], most: int = 300_000) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's votes (one bit per labeller) and features."""
    known: dict[bytes, tuple] = {}
    bad = np.array(list(LABELLERS.values()))
    for held in batches(texts):
        words, index, spans = split([t.encode() for t in held])
        if len(known) + len(words) > most:
            known.clear()
        for w in words:
            if w not in known:
                known[w] = _about(w)
        about = np.array([known[w] for w in words], np.float32).reshape(-1, 5)
        buckets = about[:, 0].astype(np.int64)
        for a, b in spans:
            places = index[a:b]
            n = max(1, b - a)
            again = float((places[1:] == places[:-1]).sum()) / n
            # Long texts repeat words anyway, so this looks at stretches of 200. A last one of up to
            # 100 words belongs to the one before it.
            cuts = [*range(200, n - 100, 200)]
            distinct = np.mean([len(set(s.tolist())) / len(s) for s in np.split(places, cuts)]) if b > a else 1
            symbols, capitals, shouts, apart = about[places, 1:].sum(axis=0) / n
            measured = np.array([again, symbols, capitals, shouts, apart, 1 - distinct])
            votes = (measured >= bad) & (b - a >= 10)
            features = np.bincount(buckets[places], minlength=BUCKETS) / n
            features[0] = again
            yield int((votes << np.arange(len(votes))).sum()), np.sqrt(features).astype(np.float16)


def posterior(votes: np.ndarray, counts: np.ndarray, share: float = 0.9, rounds: int = 200) -> np.ndarray:
    """The probability that a text with each combination of votes is good.

    ``votes`` has a row per combination, and ``share`` of all texts is taken to be good. Starts from the belief that a vote is right nine times
    of ten, which counts as much as half of all votes, and re-estimates in turn how often each labeller votes on good and on bad texts,
    and what the texts are. Votes that go together support each other.
    """
    good = np.where(votes.any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        odds = np.full(len(votes), np.log(share / (1 - share)))
        for here in votes.T:
            prior = counts[here].sum() / 2
            rates = [((counts * p)[here].sum() + prior * belief) / (part * counts.sum())
                     for p, belief, part in ((good, 0.1, share), (1 - good, 0.9, 1 - share))]
            if not prior:
                continue
            odds[here] += np.log(rates[0]) - np.log(rates[1])
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


def scores(documents: DataFrame, text: str = "text", id_column: str = "doc_id",
           threshold: float = 0.5, most_samples: int = 20_000) -> DataFrame:
    """``id_column``, ``score`` (the probability of good text) and ``kept`` of every row.

    All documents are described in one pass. Their votes are counted by combination, which
    leaves a few hundred rows at any size, for expectation-maximisation on the driver. The
    scorer is trained on up to ``most_samples`` documents' features. A text without words
    scores 0; repeated rows score alike.
    """
    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = list(describe(t.as_py() for t in part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([v for v, _ in found], pa.int32()),
                 pa.array([f.tobytes() if f.any() else None for _, f in found], pa.binary())],
                ["id", "votes", "features"])

    rows = documents.select(documents[id_column].alias("id"), documents[text].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    folder = run_dir(documents.sparkSession, "quality")
    described = write_parquet(rows.mapInArrow(run, f"id {kind}, votes int, features binary"), folder)
    full = described.filter("features is not null")
    counted = full.groupBy("votes").agg(F.count("*")).collect()
    codes = np.array([r[0] for r in counted], np.int64)
    votes = (codes[:, None] >> np.arange(len(LABELLERS)) & 1).astype(bool)
    good = posterior(votes, np.array([r[1] for r in counted], float)) if counted else codes
    meaning = dict(zip(codes.tolist(), good.tolist(), strict=True))
    chosen = smallest_hashes(full, most_samples, "features", "id").select("votes", "features").collect()
    read = lambda values: np.frombuffer(b"".join(values), np.float16).reshape(-1, BUCKETS).astype(float)
    model = Logistic(read([r[1] for r in chosen]), np.array([meaning[r[0]] for r in chosen])) if chosen else None

    def score(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            has = part.column("features").is_valid().to_numpy(zero_copy_only=False)
            found = np.zeros(part.num_rows)
            if has.any():
                found[has] = model(read(part.column("features").drop_null().to_pylist()))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found)], ["id", "score"])

    return described.select("id", "features").mapInArrow(score, f"id {kind}, score double").select(
        F.col("id").alias(id_column), "score", (F.col("score") >= threshold).alias("kept"))
