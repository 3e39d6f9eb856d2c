"""Byte-pair encoding with ragged numpy arrays.

A vocabulary is read from a ``tokenizers`` JSON file on the driver and shipped to tasks as
plain data. Texts are cut into pre-tokens; a pre-token's tokens depend on nothing around
it, so each distinct one of a task is encoded once.

:func:`merge_symbols` encodes many pre-tokens together: all of them lie end to end in one
array, and each round merges every pre-token's own lowest-ranked pair.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

#: Characters that normal form C leaves alone, and whose lower case and class (letter,
#: number, other) are the same in every Unicode version: Latin, Cyrillic, punctuation.
_PLAIN = re.compile(r"[\t-\r -~\xa0-įı-ɏА-я‐-‧]*")
_NOT_SPACE_TO_TOKENIZER = re.compile(r"[\x1c-\x1f]")
_ASCII_SPACE = re.compile(r"[ \t\n\r\x0b\x0c]+")
#: The word rule of the lower-casing vocabulary.
WORD_RULE = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
_NEVER = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    shown = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [shown[b] for b in range(256)]


_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


def plain_classes() -> np.ndarray:
    """The class of each lower-cased plain character, by code point."""
    classes = np.full(0x2D00, _OTHER, np.uint8)
    plain = (c for c in map(chr, range(0x2028)) if _PLAIN.fullmatch(c))
    for c in {low for c in plain for low in c.lower()}:
        kind = unicodedata.category(c)[0]
        if c.isspace():
            classes[ord(c)] = _SPACE
        elif kind in "LN":
            classes[ord(c)] = _LETTER if kind == "L" else _NUMBER
    return classes


class Vocabulary:
    """Token ids, ranked merges and text rules of one byte-level BPE file.

    ``text`` is the JSON file's content. Files with another model, or with steps that
    depend on text beyond a white-space-free chunk, are refused.
    """

    def __init__(self, text: str):
        self.text = text
        spec = json.loads(text)
        model, pre = spec["model"], spec["pre_tokenizer"] or {}
        steps = pre.get("pretokenizers", [pre])
        splits = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        level = [s for s in steps if s["type"] == "ByteLevel"]
        rules = spec["normalizer"] or {"type": "Sequence", "normalizers": []}
        kinds = [n["type"] for n in rules.get("normalizers", [rules])]
        if (model["type"] != "BPE" or model["dropout"] or model.get("ignore_merges")
                or len(splits) != 1 or len(level) != 1 or level[0]["use_regex"]
                or level[0]["add_prefix_space"] or kinds != ["NFC", "Replace", "Lowercase"]
                or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"]
                       for t in spec["added_tokens"])):
            raise ValueError("not a lower-casing, white-space-free byte-level BPE vocabulary")
        self.pattern = regex.compile(splits[0])
        self.classes = plain_classes() if splits[0] == WORD_RULE else None
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile(
            "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.has_decoder = spec.get("decoder") is not None
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.tokens = {i: t for t, i in ids.items()} | {i: t for t, i in self.special.items()}
        shown = byte_characters()
        self.byte_of = {c: b for b, c in enumerate(shown)}
        # Only its text rules are used; a second copy of the merges would fill each task's memory.
        self.steps = Tokenizer.from_str(json.dumps(spec | {
            "added_tokens": [], "post_processor": None, "model": {"type": "BPE", "vocab": {}, "merges": []}}))
        self.inner = np.array([ids[c] for c in shown], np.int32)
        self.last = np.array([ids[c + suffix] for c in shown], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ", 1) for m in model["merges"]]
        self.size = max(self.tokens) + 1
        left = np.array([ids[a] for a, _ in pairs], np.int64)
        right = np.array([ids[b] for _, b in pairs], np.int64)
        made = np.array([ids[a + b] for a, b in pairs], np.int32)
        key = left * self.size + right
        order = np.argsort(key, kind="stable")
        self.pair_keys, self.pair_ranks = key[order], order.astype(np.int32)
        self.made = made
        # A merge may be applied to all its places in a pre-token at once only if none of
        # the pairs its product can form ranks before it.
        first_use = np.full(self.size, _NEVER, np.int64)
        np.minimum.at(first_use, left, np.arange(len(pairs)))
        np.minimum.at(first_use, right, np.arange(len(pairs)))
        self.one_by_one = first_use[made] < np.arange(len(pairs))
        self.pairs = left.astype(np.int32), right.astype(np.int32)
        self.suffix = suffix

    def __reduce__(self):
        return Vocabulary, (self.text,)

    def pair_texts(self) -> Iterable[tuple[str, str]]:
        """Both symbols of every merge, in order of rank."""
        return ((self.tokens[a], self.tokens[b]) for a, b in zip(*map(np.ndarray.tolist, self.pairs), strict=True))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; a huge number where no merge exists."""
        key = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pair_keys, key)
        at[at == len(self.pair_keys)] = 0
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NEVER)

    def pretokens(self, text: str) -> list[str]:
        """The text's pre-tokens in order; a special token's string stays whole."""
        if _NOT_SPACE_TO_TOKENIZER.search(text):
            parts = [c for c in _ASCII_SPACE.split(text) if c]
        else:
            parts = text.split()
        return [p for c in parts for p in self._chunk(c)]

    def _chunk(self, chunk: str) -> list[str]:
        if _PLAIN.fullmatch(chunk) and "<|" not in chunk:
            return self.pattern.findall(chunk.lower())
        out: list[str] = []
        at = 0
        for m in self.special_pattern.finditer(chunk):
            out += [*self._other(chunk[at:m.start()]), m[0]]
            at = m.end()
        return out + self._other(chunk[at:])

    def _other(self, text: str) -> list[str]:
        # Other scripts depend on the Unicode version, so the file's own steps run here.
        shown = self.steps.pre_tokenizer.pre_tokenize_str(self.steps.normalizer.normalize_str(text))
        return [bytes(map(self.byte_of.__getitem__, p)).decode() for p, _ in shown]


    def cut(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """All texts' pre-tokens: the distinct ones, each place's index into them, and where
        each text's places start and stop. White space may stand among them."""
        easy = [self.classes is not None and "<|" not in t and bool(_PLAIN.fullmatch(t))
                for t in texts]
        start, stop = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        plain = np.array(easy, bool)
        array, start[plain], stop[plain] = self._cut_plain([t for t, e in zip(texts, easy) if e])
        rest = [self.pretokens(t) for t, e in zip(texts, easy) if not e]
        stop[~plain] = len(array) + np.cumsum(np.fromiter(map(len, rest), np.int64, len(rest)))
        start[~plain] = stop[~plain] - np.fromiter(map(len, rest), np.int64, len(rest))
        if rest:
            array = pa.concat_arrays([array, pa.array([w for r in rest for w in r], pa.string())])
        coded = array.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return distinct, coded.indices.to_numpy(), start, stop

    def _cut_plain(self, texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """:data:`WORD_RULE` on plain texts laid end to end, one class per character."""
        if not texts:
            return pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.int64)
        joined = "\n".join(texts).lower() + "\n\n\n"
        code = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kind = self.classes[code]
        first = np.ones(len(code), bool)
        first[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER)
        # An apostrophe that stands alone takes these letters after it: 's 't 'm 'd 're 've 'll.
        mark = np.flatnonzero(code[:-3] == ord("'"))
        mark = mark[first[mark] & first[mark + 1]]
        one = np.isin(code[mark + 1], [ord(c) for c in "stmd"])
        two = np.isin(code[mark + 1].astype(np.int64) << 16 | code[mark + 2],
                      [ord(a) << 16 | ord(b) for a, b in ("re", "ve", "ll")])
        first[mark[one | two] + 1] = False
        first[mark[one] + 2] = True
        first[mark[two] + 3] = True
        at = np.flatnonzero(first)
        data = joined.encode()
        if len(data) > len(code):
            width = (1 + (code >= 0x80) + (code >= 0x800)).astype(np.int32)
            offsets = np.append((np.cumsum(width, dtype=np.int32) - width)[at], len(data))
        else:
            offsets = np.append(at, len(data))
        array = pa.StringArray.from_buffers(
            len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes + 1) - 1
        return array, np.searchsorted(at, ends - sizes), np.searchsorted(at, ends)


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in the JSON file at ``path``, read on the driver."""
    with open(path, encoding="utf-8") as f:
        return Vocabulary(f.read())


def symbols(vocabulary: Vocabulary, words: list[bytes], ends: Iterable[bool] | None = None
            ) -> tuple[np.ndarray, np.ndarray]:
    """First symbols of all words end to end, and where each word starts.

    A word's last byte takes the end-of-word form, unless ``ends`` says that the word
    goes on. Words are not empty.
    """
    raw = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    stops = np.cumsum(lengths)
    flat = vocabulary.inner[raw]
    final = stops - 1 if ends is None else (stops - 1)[np.fromiter(ends, bool, len(words))]
    flat[final] = vocabulary.last[raw[final]]
    return flat, stops - lengths


def merge_symbols(vocabulary: Vocabulary, flat: np.ndarray, starts: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Encode all words together; returns their tokens end to end and each one's count.

    Every round finds each word's lowest-ranked pair and merges it wherever it stands in
    that word, left to right, in all words at once. Words without a mergeable pair leave
    the array, so a round costs what is still changing.
    """
    n = len(starts)
    counts = np.zeros(n, np.int64)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    word = np.arange(n)
    lengths = np.diff(np.append(starts, len(flat)))
    rank = np.full(len(flat), _NEVER, np.int32)
    if len(flat) > 1:
        rank[:-1] = vocabulary.ranks(flat[:-1], flat[1:])
    if n:
        rank[starts + lengths - 1] = _NEVER
    while len(word):
        best = np.minimum.reduceat(rank, starts)
        live = best != _NEVER
        if not live.all():
            inside = np.repeat(live, lengths)
            done.append((word[~live], flat[~inside]))
            counts[word[~live]] = lengths[~live]
            word, lengths, best = word[live], lengths[live], best[live]
            flat, rank = flat[inside], rank[inside]
            if not len(word):
                break
            starts = np.cumsum(lengths) - lengths
        at = np.flatnonzero(rank == np.repeat(best, lengths))
        owner = np.searchsorted(starts, at, side="right") - 1
        if len(at) > len(word):
            first = np.append(True, owner[1:] != owner[:-1])
            # In a run such as a a a, the pairs overlap: take every other one.
            fresh = first | np.append(True, np.diff(at) != 1)
            begin = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            take = (np.arange(len(at)) - begin) % 2 == 0
            take &= first | ~vocabulary.one_by_one[rank[at]]
            at, owner = at[take], owner[take]
        flat[at] = vocabulary.made[rank[at]]
        keep = np.ones(len(flat), bool)
        keep[at + 1] = False
        lengths = lengths - np.bincount(owner, minlength=len(word))
        place = (np.cumsum(keep) - 1)[at]
        rank[at] = rank[at + 1]  # a word's last symbol keeps having no pair
        flat, rank = flat[keep], rank[keep]
        starts = np.cumsum(lengths) - lengths
        final = np.zeros(len(flat) + 1, bool)
        final[starts + lengths - 1] = True
        right = place[~final[place]]
        rank[right] = vocabulary.ranks(flat[right], flat[right + 1])
        rank[place[final[place]]] = _NEVER
        left = place - 1
        left = left[(left >= 0) & ~final[left]]
        rank[left] = vocabulary.ranks(flat[left], flat[left + 1])
    if not done:
        return np.zeros(0, np.int32), counts
    # Put the words back into the order they came in.
    order = np.concatenate([w for w, _ in done])
    tokens = np.concatenate([t for _, t in done])
    size = counts[order]
    target = (np.cumsum(counts) - counts)[order]
    source = np.cumsum(size) - size
    out = np.empty(len(tokens), np.int32)
    out[np.arange(len(tokens)) + np.repeat(target - source, size)] = tokens
    return out, counts


class PretokenTable(dict):
    """What each pre-token of a task's texts encodes to, worked out once per distinct one.

    ``encode`` turns a list of distinct pre-tokens (UTF-8, not empty) into one value each,
    ``special`` gives the value of a special token's id, and ``nothing`` is white space's.
    At most ``most`` values are kept; beyond that the table starts anew, which costs time
    and changes nothing.
    """

    def __init__(self, vocabulary: Vocabulary, encode: Callable[[list[bytes]], list],
                 special: Callable[[int], object], nothing: object, most: int = 300_000):
        super().__init__()
        self.vocabulary, self.encode, self.most = vocabulary, encode, most
        self.nothing = nothing
        self.specials = {text: special(i) for text, i in vocabulary.special.items()}
        self.update(self.specials)

    def batches(self, texts: Iterable[str | None], most_chars: int = 2_000_000
                ) -> Iterable[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
        """For runs of texts (null: empty), in order: the values of their distinct
        pre-tokens, each place's index into them, and where each text starts and stops."""
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= most_chars:
                yield self._values(held)
                held, size = [], 0
        if held:
            yield self._values(held)

    def _values(self, texts: list[str]) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
        found, index, start, stop = self.vocabulary.cut(texts)
        new = [w for w in found if w not in self]
        if len(self) + len(new) > self.most:
            self.clear()
            self.update(self.specials)
            new = [w for w in found if w not in self]
        words = [w for w in new if not w.isspace() or w in "\x1c\x1d\x1e\x1f"]
        self.update(dict.fromkeys(new, self.nothing))
        if words:
            self.update(zip(words, self.encode([w.encode() for w in words]), strict=True))
        return list(map(self.__getitem__, found)), index, start, stop

