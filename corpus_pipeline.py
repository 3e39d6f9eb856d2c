"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Each stage is a function of a session, the documents its predecessor kept and the folder that
holds the other tables. All but the last return documents with their own columns. :func:`run`
writes every stage's result to the shared folder and starts the next one from there, so a lost
executor never takes more than one stage back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm import mixing, near_texts, quality, toxicity, transducer
from adtide.llm.queries import vocabulary_path
from adtide.session import read_table, run_dir, write_parquet


def _keyed(documents: DataFrame, key: Column | None = None) -> DataFrame:
    """What the operators read of the documents, a ``row_key``, and each whole as ``document``.

    Ids can be missing or repeated, so the key is made from id and text: rows that share it are
    equal in both, and what holds for one holds for all. No column of the documents can clash.
    """
    if key is None:
        key = F.unhex(F.sha2(F.to_json(F.struct("doc_id", "text")), 256))
    return documents.select(key.alias("row_key"), "doc_id", "text", "source", F.struct("*").alias("document"))


def _keep(keyed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose ``row_key`` is among the chosen ones."""
    return keyed.join(chosen.select("row_key").distinct(), "row_key", "left_semi").select("document.*")


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Remove documents that the toxicity score rejects."""
    keyed = _keyed(documents)
    scored = toxicity.scores(keyed, read_table(spark, folder, "labels"), row_key="row_key")
    return _keep(keyed, scored.filter("predicted = 0"))


def drop_low_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Remove documents that the quality score rejects, those without words among them."""
    keyed = _keyed(documents)
    return _keep(keyed, quality.scores(keyed, id_column="row_key").filter("kept"))


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, if any has one."""
    # Numbers can differ when rows are read again, so they are written with their rows.
    numbered = write_parquet(_keyed(documents, F.monotonically_increasing_id()), run_dir(spark, "numbered"))
    groups = near_texts.near_duplicates(numbered, id_column="row_key").select("row_key", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = groups.join(numbered.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(
        F.min_by("row_key", order).alias("row_key"))
    return _keep(numbered, first)


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Weigh the sources; documents of scarce ones are repeated, up to three times."""
    return mixing.mixed_documents(_keyed(documents), [5, 2, 1], id_column="row_key").select("document.*")


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and digests of them and of the text they decode to."""
    return transducer.round_trip(documents, vocabulary_path(), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the last one's result."""
    out = run_dir(spark, "corpus")
    documents = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        documents = write_parquet(stage(spark, documents, folder), f"{out}/stage-{number}")
    return documents
