"""Benchmark passages in training documents, found by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.llm.words import LOWER, batches, split
from adtide.session import run_dir, write_parquet

#: What separates words: ASCII characters other than digits and letters.
_APART = ~np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(128, 256)])
_FACTORS = np.random.default_rng(13).integers(1, 2 ** 63, 64, np.uint64) | np.uint64(1)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, and where each text's words end."""
    distinct, index, spans = split([t.encode().translate(LOWER) for t in texts], _APART)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return hashes[index], np.array([b for _, b in spans], np.int64)


def _grams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each start on."""
    total = np.full(len(starts), length, np.uint64)
    for k in range(length):
        total += hashes[starts + k] * _FACTORS[k]
    total ^= total >> np.uint64(31)
    total *= _FACTORS[-1]
    return total ^ total >> np.uint64(29)


def windows(hashes: np.ndarray, ends: np.ndarray, length: int, gram: int,
            passing: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, ...]:
    """All windows of ``length`` words: text, start in it, fingerprint and hash of each.

    A window's fingerprint is the least hash of its ``gram``-word pieces. Neighbouring windows
    mostly share theirs, and equal windows always do. With ``passing``, only windows whose
    fingerprint passes are returned.
    """
    gram = min(gram, length)
    n = max(0, len(hashes) - length + 1)
    pieces = _grams(hashes, np.arange(n + length - gram if n else 0), gram)
    least = pieces[:n].copy()
    for k in range(1, length - gram + 1):
        np.minimum(least, pieces[k:k + n], out=least)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:n]
    fits = np.arange(n) + length <= ends[text]
    starts = np.flatnonzero(fits if passing is None else fits & passing(least))
    text = text[starts]
    return (text, (starts - (ends[text - 1] * (text > 0))).astype(np.int32), least[starts].view(np.int64),
            _grams(hashes, starts, length).view(np.int64))


def _item_windows(length: int, gram: int):
    """Every window of the benchmark's items; a shorter item is one window."""
    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            hashes, ends = word_hashes([t or "" for t in part["text"].to_pylist()])
            sizes = np.minimum(np.diff(ends, prepend=0), length)
            for size in np.unique(sizes[sizes > 0]).tolist():
                text, _, prints, found = windows(hashes, ends, size, gram)
                own = sizes[text] == size
                yield pa.RecordBatch.from_arrays(
                    [part["item"].take(pa.array(text[own])), pa.array(np.full(own.sum(), size, np.int32)),
                     pa.array(prints[own]), pa.array(found[own])], ["item", "length", "print", "window"])
    return run


_HIT = pa.struct([("print", pa.int64()), ("window", pa.int64()), ("starts", pa.list_(pa.int32()))])


def _candidates(lengths: list[int], gram: int, passing):
    """Words of every text, and its distinct windows whose fingerprint may be a benchmark's."""
    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts: list[int] = []
            hits: list[list[dict]] = []
            for texts in batches(t.as_py() for t in part["text"]):
                hashes, ends = word_hashes(texts)
                counts += np.diff(ends, prepend=0).tolist()
                own: list[list[dict]] = [[] for _ in texts]
                for length in lengths:
                    text, start, prints, found = windows(hashes, ends, length, gram, passing)
                    order = np.lexsort((found, text))
                    new = (np.diff(text[order], prepend=-1) != 0) | np.append(True, np.diff(found[order]) != 0)[:len(order)]
                    for places in np.split(order, np.flatnonzero(new)[1:]) if len(order) else []:
                        one = places[0]
                        own[text[one]].append({"print": prints[one], "window": found[one], "starts": start[places]})
                hits += own
            yield pa.RecordBatch.from_arrays(
                [part["row"], part["id"], pa.array(counts, pa.int64()), pa.array(hits, pa.list_(_HIT))],
                ["row", "id", "n_words", "hits"])
    return run


def _spans(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend hits: windows that overlap or touch become one span."""
    for part in parts:
        out = []
        for found in part["found"].to_pylist():
            starts = np.concatenate([f["starts"] for f in found])
            stops = starts + np.repeat([f["length"] for f in found], [len(f["starts"]) for f in found])
            order = np.argsort(starts)
            starts, reach = starts[order], np.maximum.accumulate(stops[order])
            first = np.append(True, starts[1:] > reach[:-1])
            last = np.append(first[1:], True)
            out.append([{"start": a, "stop": b} for a, b in zip(starts[first].tolist(), reach[last].tolist())])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        yield pa.RecordBatch.from_arrays([part["row"], part["items"], pa.array(out, kind)],
                                         ["row", "items", "spans"])


def _filter(prints: DataFrame, most_bits: int):
    """A test that every one of the hashes passes, and few others: one bit per hash.

    The bitmap has about 64 places per hash, but no more than ``2 ** most_bits``, so its size is
    bounded however large the benchmark is.
    """
    bits = min(most_bits, max(15, (64 * prints.count()).bit_length()))
    place = F.shiftrightunsigned("print", 64 - bits) + 1
    parts = prints.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bitmap")).collect()
    whole = np.zeros(2 ** bits // 8, np.uint8)
    for at, bitmap in parts:
        whole[(at - 1) * 4096:at * 4096] = np.frombuffer(bitmap, np.uint8)
    held = prints.sparkSession.sparkContext.broadcast(whole)

    def passing(values: np.ndarray) -> np.ndarray:
        place = values >> np.uint64(64 - bits)
        return held.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
    return passing


def contamination(documents: DataFrame, benchmark: DataFrame, length: int = 10, gram: int = 5,
                  text: str = "text", id_column: str = "doc_id", item_text: str = "text",
                  item_id: str = "item_id", filter_bits: int = 27) -> DataFrame:
    """Where documents repeat ``length`` consecutive words of a benchmark item.

    Returns one row per document: ``id_column``, ``n_words``, ``spans`` (from ``start`` up to
    ``stop``, in words, in order and apart) and ``items`` (the ids of the items found, as sorted
    strings without repeats). Words are runs of digits, letters and non-ASCII characters, with
    A-Z lower-cased. An item with fewer words must occur whole; one without words never does.
    Texts that are null or empty have no words. Repeated documents get a row each. An item
    without an id marks words, but is not listed.

    Every window of ``length`` words is represented by the least hash of its ``gram``-word
    pieces. A passage shared by both sides holds such a window, whose fingerprint is then the
    same on both, so none is missed. Fingerprints that no item has are dropped where the
    document lies, by a bitmap; the rest are joined with those of the benchmark, and windows
    that agree as a whole are extended to spans. Texts are read once and never shuffled, and a
    passage that many documents share costs each of them a few numbers.
    """
    folder = run_dir(documents.sparkSession, "decontamination")
    items = benchmark.select(benchmark[item_id].cast("string").alias("item"),
                             benchmark[item_text].cast("string").alias("text"))
    tests = write_parquet(
        items.mapInArrow(_item_windows(length, gram), "item string, length int, print long, window long")
        .groupBy("print", "window", "length").agg(F.array_sort(F.collect_set("item")).alias("items")),
        f"{folder}/benchmark")
    lengths = [r[0] for r in tests.select("length").distinct().collect()]  # at most ``length`` numbers
    rows = documents.select(F.monotonically_increasing_id().alias("row"), documents[id_column].alias("id"),
                            documents[text].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    read = write_parquet(rows.mapInArrow(
        _candidates(sorted(lengths), gram, _filter(tests.select("print").distinct(), filter_bits)),
        f"row long, id {kind}, n_words long, hits array<struct<print:long,window:long,starts:array<int>>>"),
        f"{folder}/documents")
    hits = read.select("row", F.explode("hits").alias("h")).select("row", "h.*")
    found = (hits.join(tests, ["print", "window"]).groupBy("row")
             .agg(F.collect_list(F.struct("starts", "length")).alias("found"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
             .mapInArrow(_spans, "row long, items array<string>, spans array<struct<start:int,stop:int>>"))
    return read.select("row", "id", "n_words").join(found, "row", "left").select(
        F.col("id").alias(id_column), "n_words",
        *(F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("spans", "items")))
