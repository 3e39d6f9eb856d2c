"""Cutting batches of texts into words with arrays instead of loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Lower-case letters of a-z for A-Z, other bytes as they are.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def batches(texts: Iterable[str | None], most_chars: int = 2_000_000) -> Iterator[list[str]]:
    """The texts in runs of limited size; a null one becomes empty."""
    held: list[str] = []
    size = 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= most_chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def split(texts: list[bytes], apart: np.ndarray = _SPACE
          ) -> tuple[list[bytes], np.ndarray, list[tuple[int, int]]]:
    """Words are runs of anything but ASCII white space. Returns the distinct ones, each
    place's index into them, and where each text's places start and stop. ``apart`` marks the
    byte values between words, the newline among them."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = apart[data]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    letters = np.cumsum(~space, dtype=np.int32)
    offsets = np.append(letters[starts] - 1, letters[-1]).astype(np.int32)
    words = pa.BinaryArray.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~space])])
    coded = words.dictionary_encode()
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    stops = np.searchsorted(starts, ends).tolist()
    return (coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(),
            list(zip([0, *stops], stops)))
