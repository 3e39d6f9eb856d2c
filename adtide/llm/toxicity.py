"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on what toxic text has of
its own. A word that the toxic dictionary compresses better than the ordinary one is evidence;
how much evidence makes a document toxic is calibrated on labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.llm.key_filter import smallest_hashes
from adtide.llm.linear import Logistic
from adtide.llm.words import batches, split

_EDGES = b".,;:!?\"'()"
_MOST = 8  # bytes saved beyond this count alike
#: Toxic text's own words are in this share of its samples, and in so many times the share of
#: ordinary ones. Samples can be labelled wrongly, so such a word may well be in both.
COMMON, TIMES = 0.015, 30
#: The ordinary dictionary is trained on whole texts until they hold so many bytes.
DICTIONARY_BYTES = 12_000_000
#: The same for both dictionaries, whatever their size, so that only content tells them apart.
_SETTINGS = dict(window_log=16, hash_log=15, chain_log=15, search_log=5, min_match=5,
                 strategy=zstandard.STRATEGY_GREEDY, write_content_size=False,
                 write_dict_id=False, write_checksum=False)


def _dictionary(size: int, samples: list[bytes], segment: int) -> bytes:
    """Content of a trained dictionary; of few samples, simply their end."""
    try:
        trained = zstandard.train_dictionary(size, samples, k=segment, d=8)
        return trained.as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b" ".join(samples)[-size:]


class Distance:
    """How many bytes the toxic dictionary saves over the ordinary one, word by word."""

    def __init__(self, ordinary: bytes, toxic: bytes, most: int = 400_000):
        self.ordinary, self.toxic, self.most = ordinary, toxic, most
        # Compressors don't look for matches in a text's last bytes, so each word is
        # followed by some that both dictionaries end with.
        self.tail = b" 0123456789 0123456789 "
        self.saved: dict[bytes, int] = {}
        self.compressors = [self._compressor(d + self.tail) for d in (ordinary, toxic)]

    def __reduce__(self):
        return Distance, (self.ordinary, self.toxic, self.most)

    @staticmethod
    def _compressor(content: bytes):
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
        held.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(compression_params=settings, dict_data=held)

    def _measure(self, word: bytes) -> int:
        window = b" " + word.strip(_EDGES) + self.tail
        ordinary, toxic = (len(c.compress(window)) for c in self.compressors)
        return min(max(ordinary - toxic, 0), _MOST)

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        """Per text: how many words save 2, 3, ... bytes, as logs and as shares, and its length."""
        out = []
        for held in batches(texts):
            words, index, spans = split([t.lower().encode() for t in held])
            if len(self.saved) + len(words) > self.most:
                self.saved.clear()
            for w in words:
                if w not in self.saved:
                    self.saved[w] = self._measure(w)
            saved = np.fromiter(map(self.saved.__getitem__, words), np.int64, len(words))[index]
            counts = np.zeros((len(held), _MOST + 1))
            sizes = np.array([b - a for a, b in spans])
            np.add.at(counts, (np.repeat(np.arange(len(held)), sizes), saved), 1)
            n = np.maximum(sizes, 1)[:, None]
            out.append(np.hstack([np.log1p(counts[:, 2:]), np.sqrt(counts[:, 2:] / n), np.log(n)]))
        return np.concatenate(out) if out else np.zeros((0, 2 * _MOST - 1))


def _words(text: str) -> set[bytes]:
    return {w.strip(_EDGES) for w in text.lower().encode().split()}


def typical(toxic: list[str], ordinary: list[str]) -> set[bytes]:
    """The words that are common in toxic texts and far less so in ordinary ones."""
    often = Counter(w for t in toxic for w in _words(t) if len(w) >= 4)
    least = max(2, round(COMMON * len(toxic)))
    often = {w: n for w, n in often.items() if n >= least}
    seen = Counter(w for t in ordinary for w in _words(t) if w in often)
    return {w for w, n in often.items() if n * len(ordinary) >= TIMES * seen[w] * len(toxic)}


def train(toxic: list[str], ordinary: list[str]) -> tuple[Distance, Logistic | float]:
    """Dictionaries from three quarters of the samples, calibration on the others.

    Without samples of both kinds there is nothing to compare, and the second result is the
    score that every text gets.
    """
    if len(toxic) < 4 or len(ordinary) < 4:
        return Distance(b" " * 64, b" " * 64), float(len(toxic) > len(ordinary))
    learn = [[t for i, t in enumerate(kind) if i % 4] for kind in (toxic, ordinary)]
    known = typical(*(list(dict.fromkeys(kind)) for kind in learn))
    own = [b" " + b" ".join(sorted(_words(t) & known)) + b" " for t in dict.fromkeys(learn[0])]
    parts: list[bytes] = []
    size = 0
    for text in learn[1]:
        if size >= DICTIONARY_BYTES:
            break
        text = b" ".join(w for w in text.lower().encode().split() if w.strip(_EDGES) not in known)
        parts += [text[i:i + 1000] for i in range(0, len(text), 1000)]
        size += len(text)
    distance = Distance(_dictionary(65536, parts, 64), _dictionary(4096, [t for t in own if len(t) > 8], 16))
    features = distance.features([*toxic[::4], *ordinary[::4]])
    labels = np.arange(len(features)) < len(toxic[::4])
    return distance, Logistic(features, labels)


def samples(documents: DataFrame, labels: DataFrame, toxic: int, most: int, text: str,
            id_column: str, longest: int) -> list[str]:
    """Up to ``most`` labelled texts of one kind, of at most ``longest`` bytes each, chosen by
    hash, so reruns agree."""
    chosen = smallest_hashes(labels.filter((F.col("toxic") == toxic) & F.col(id_column).isNotNull())
                             .select(id_column).distinct(), most, id_column)
    found = (documents.select(id_column, text).filter(F.octet_length(text) <= longest)
             .join(chosen, id_column).orderBy(F.xxhash64(id_column), text).limit(most).collect())
    return [r[1] for r in found]


def scores(documents: DataFrame, labels: DataFrame, text: str = "text", id_column: str = "doc_id",
           threshold: float = 0.7, most_samples: int = 4000, longest_sample: int = 20_000,
           row_key: str | None = None) -> DataFrame:
    """``id_column``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every row.

    ``labels`` holds ``id_column`` and ``toxic`` (0, 1 or null) for some documents. Up to
    ``most_samples`` toxic texts and twice as many others, of up to ``longest_sample`` bytes
    each, are taken to the driver to train on. Whole texts of any length are scored, word by
    word, where they lie; nothing is shuffled. Texts that are null or empty
    are scored like a text without evidence. If labels of one kind are missing, all scores
    are the same. With ``row_key``, that column names the rows of the result, for documents
    whose ids are missing or repeated.
    """
    toxic, ordinary = (samples(documents, labels, kind, most, text, id_column, longest_sample)
                       for kind, most in ((1, most_samples), (0, 2 * most_samples)))
    distance, model = train(toxic, ordinary)

    def score(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            features = distance.features(t.as_py() for t in part.column("text"))
            found = np.full(len(features), model) if isinstance(model, float) else model(features)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.float64())],
                                             ["id", "score"])

    name = row_key or id_column
    rows = documents.select(documents[name].alias("id"), documents[text].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").select(
        F.col("id").alias(name), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
