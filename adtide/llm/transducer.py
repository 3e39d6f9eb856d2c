"""Streaming encoding and decoding with a bounded lookahead."""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.llm import bpe


def sufficient_lookahead(vocabulary: bpe.Vocabulary) -> int:
    """How many bytes of a pre-token after a token's end can still change that token.

    What follows a place reaches back over it only through a chain of merges, each of an
    earlier rank than the one before it and overlapping it. In rank order, this finds for
    every merge the furthest reach of a chain that starts with it; the longest is enough
    for all texts. The end of a word counts as one more byte.
    """
    by_start: dict[str, int] = {}
    by_text: dict[str, int] = {}
    longest = 1
    for left, right in vocabulary.pair_texts():
        text = left + right
        if vocabulary.suffix and text.endswith(vocabulary.suffix):
            text = text.removesuffix(vocabulary.suffix) + " "
        reach = len(text)
        for at in range(1, len(text)):
            if more := by_start.get(text[at:]):
                reach = max(reach, at + more)
            for end in range(at + 2, len(text)):
                if more := by_text.get(text[at:end]):
                    reach = max(reach, at + more)
        for end in range(1, len(text) + 1):
            start = text[:end]
            by_start[start] = max(by_start.get(start, 0), reach)
        by_text[text] = max(by_text.get(text, 0), reach)
        longest = max(longest, reach)
    return longest


class Encoder:
    """Encodes pre-tokens of any length in windows of fixed size.

    A window holds the lookahead and one block. Its tokens that end at least the lookahead
    before the window does are stable and are emitted; the next window starts after them.
    Most pre-tokens are shorter than a window and take one step. Many pre-tokens advance
    side by side, and each holds one window at a time.
    """

    def __init__(self, vocabulary: bpe.Vocabulary, lookahead: int | None = None,
                 block: int = 4096):
        self.vocabulary = vocabulary
        self.lookahead = lookahead or sufficient_lookahead(vocabulary)
        shortened = (t.removesuffix(vocabulary.suffix) if vocabulary.suffix else t
                     for t in (vocabulary.tokens.get(i, "") for i in range(vocabulary.size)))
        self.n_bytes = np.array([len(t) for t in shortened], np.int64)
        self.window = self.lookahead + max(block, int(self.n_bytes.max()))

    def stream(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yields (indexes of words, their next stable token ids as an array of arrays)."""
        active = np.arange(len(words))
        at = np.zeros(len(words), np.int64)
        while len(active):
            parts = [words[i][at[i]:at[i] + self.window] for i in active]
            ends = [at[i] + self.window >= len(words[i]) for i in active]
            tokens, counts = bpe.merge_symbols(
                self.vocabulary, *bpe.symbols(self.vocabulary, parts, ends))
            split = np.split(tokens, np.cumsum(counts)[:-1])
            for k in np.flatnonzero(~np.array(ends)):
                stops = np.cumsum(self.n_bytes[split[k]])
                stable = int(np.searchsorted(stops, self.window - self.lookahead, side="right"))
                split[k] = split[k][:stable]
                at[active[k]] += int(stops[stable - 1])
            yield active, split
            active = active[~np.array(ends)]

    def encode(self, words: list[bytes]) -> list[np.ndarray]:
        """All token ids of each word."""
        out: list = [None] * len(words)
        for which, tokens in self.stream(words):
            for i, t in zip(which.tolist(), tokens, strict=True):
                out[i] = t if out[i] is None else np.concatenate([out[i], t])
        return out


class Decoder:
    """Turns token ids into text piece by piece.

    The state is the bytes of a character that is not complete yet, and whether a token
    came before. Vocabularies without a decoding rule put a space between tokens and show
    them as they are written in the file; byte-level ones give the bytes they stand for.
    """

    def __init__(self, vocabulary: bpe.Vocabulary):
        byte_of = vocabulary.byte_of
        self.pieces = {
            i: bytes(map(byte_of.__getitem__, t))
            if vocabulary.has_decoder and t not in vocabulary.special else t.encode()
            for i, t in vocabulary.tokens.items()}
        self.between = b"" if vocabulary.has_decoder else b" "
        self.reset()

    def reset(self) -> None:
        self.text = codecs.getincrementaldecoder("utf-8")("replace")
        self.started = False

    def feed(self, ids: Iterable[int]) -> str:
        """The text that these further ids complete."""
        out = self.between.join(map(self.pieces.__getitem__, ids))
        if self.started and out:
            out = self.between + out
        self.started |= bool(out)
        return self.text.decode(out)

    def finish(self) -> str:
        """What is left of the text; the decoder is then ready for the next one."""
        rest = self.text.decode(b"", final=True)
        self.reset()
        return rest


#: Digests are fed so many pre-tokens at a time.
_RUN = 4096
#: Texts are encoded together up to so many characters.
_CHARS = 500_000


def round_trip(documents: DataFrame, vocabulary_path: str, text: str = "text",
               id_column: str = "doc_id", keep_ids: bool = False) -> DataFrame:
    """Encode every text and decode its tokens again.

    Returns ``id_column``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one
    space) and ``decoded_sha256`` (of the decoded text), both in lower-case hexadecimal;
    with ``keep_ids``, also ``ids`` (array of int). A null text counts as
    empty. Repeated rows and null ids stay, other columns are not read, nothing is
    shuffled, and digests are fed piece by piece, so a long text needs little memory.
    """
    vocabulary = bpe.read_vocabulary(vocabulary_path)
    lookahead = sufficient_lookahead(vocabulary)

    def batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(vocabulary, lookahead), Decoder(vocabulary)

        def shown(ids: list[int]) -> tuple[int, str, str]:
            text = decoder.feed(ids) + decoder.finish()
            return len(ids), "".join(f"{i} " for i in ids), text + between

        between = "" if vocabulary.has_decoder else " "
        table = bpe.PretokenTable(
            vocabulary, lambda words: [shown(t.tolist()) for t in encoder.encode(words)],
            lambda i: shown([i]), (0, "", ""), most=300_000)
        for part in parts:
            done = 0
            # Each run of texts is handed on before the next, so a large batch is never held twice.
            for values, index, start, stop in table.batches((t.as_py() for t in part.column("text")), _CHARS):
                rows = []
                counts, ids, texts = (list(x) for x in zip(*values, strict=True)) if values else ([], [], [])
                for a, b in zip(start.tolist(), stop.tolist(), strict=True):
                    of_ids, of_text, n, kept = hashlib.sha256(), hashlib.sha256(), 0, []
                    for at in range(a, b, _RUN):
                        places = index[at:min(at + _RUN, b)].tolist()
                        n += sum(map(counts.__getitem__, places))
                        some_ids = "".join(map(ids.__getitem__, places))
                        decoded = "".join(map(texts.__getitem__, places))
                        if keep_ids:
                            kept.append(np.fromstring(some_ids, np.int32, sep=" "))
                        if at + _RUN >= b:
                            some_ids, decoded = some_ids[:-1], decoded.removesuffix(between)
                        of_ids.update(some_ids.encode())
                        of_text.update(decoded.encode())
                    rows.append((n, of_ids.hexdigest(), of_text.hexdigest())
                                + ((np.concatenate(kept or [np.zeros(0, np.int32)]),) if keep_ids else ()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").slice(done, len(rows)),
                     *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))], names)
                done += len(rows)

    kinds = [pa.int64(), pa.string(), pa.string()] + [pa.list_(pa.int32())] * keep_ids
    names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * keep_ids
    rows = documents.select(documents[id_column].alias("id"),
                            documents[text].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(
        batches, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
        + ", ids array<int>" * keep_ids)
    return out.withColumnRenamed("id", id_column)
