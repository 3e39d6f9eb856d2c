"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.llm import bpe


def count_tokens(documents: DataFrame, vocabulary_path: str, text: str = "text",
                 id_column: str = "doc_id", limit: int = 2048) -> DataFrame:
    """``id_column``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row.

    Tokens are those of the vocabulary file's own library, without added begin or end
    tokens; special tokens written inside a text count as one. A null text counts as
    empty: 0 bytes, 0 tokens. Repeated rows and null ids stay as they are, and other
    columns are not read.

    Each Arrow batch is cut into pre-tokens, and those not seen yet by the task are merged
    together in ragged arrays (:func:`adtide.llm.bpe.merge_symbols`), so the work follows
    the text, not the length of any one document. There is no shuffle.
    """
    vocabulary = bpe.read_vocabulary(vocabulary_path)

    def count(words: list[bytes]) -> list[int]:
        return bpe.merge_symbols(vocabulary, *bpe.symbols(vocabulary, words))[1].tolist()

    def batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = bpe.PretokenTable(vocabulary, count, lambda _: 1, 0, most=1_000_000)
        for part in parts:
            counts: list[int] = []
            for values, index, start, stop in table.batches(t.as_py() for t in part.column("text")):
                before = np.append(0, np.cumsum(np.array(values, np.int64)[index]))
                counts += (before[stop] - before[start]).tolist()
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("n_bytes"), pa.array(counts, pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    rows = documents.select(
        documents[id_column].alias("id"),
        F.coalesce(F.octet_length(documents[text]), F.lit(0)).cast("long").alias("n_bytes"),
        documents[text].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(batches, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
