"""The operators applied to the corpus tables, whole, with production parameters.

Each function takes a session and the folder that holds the tables, and returns a
DataFrame with one row per document or vector (per query and rank for the search).
Tokenizer files are looked for in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm import token_counts as counts
from adtide.llm import (
    clustering,
    decontamination,
    mixing,
    near_texts,
    near_vectors,
    quality,
    sharding,
    token_files,
    toxicity,
    transducer,
    vector_search,
)
from adtide.session import read_table


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return counts.count_tokens(read_table(spark, folder, "documents"), vocabulary_path())


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    return transducer.round_trip(read_table(spark, folder, "documents"), vocabulary_path())


def token_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list what they hold for every document."""
    documents = read_table(spark, folder, "documents")
    files = token_files.write_tokens(documents, vocabulary_path(), end_id=1)
    return token_files.read_digests(files, documents.schema["doc_id"].dataType.simpleString())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, and the one document of each that is kept."""
    return near_texts.near_duplicates(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix that weighs its sources 5, 2, 1, ..."""
    return mixing.mix(read_table(spark, folder, "documents"), [5, 2, 1])


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, cut along source, language and length."""
    documents = read_table(spark, folder, "documents")
    found = sharding.shards(documents, {
        "length": F.log1p("n_chars"), "language": sharding.text_order(documents["lang"]),
        "source": sharding.text_order(documents["source"])}, 8)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's group of near copies with the same label, and which one is kept."""
    return near_vectors.near_duplicates(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, and whether to keep it."""
    return quality.scores(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels.

    The documents of the last third are marked as held out, so that its labels can judge the
    scores.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    found = toxicity.scores(documents, labels.filter(~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the 64-dimensional vectors, with their inertia and final centroids."""
    found, centroids = clustering.clusters(read_table(spark, folder, "embeddings"), 64, seed=3)
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per cluster.
    digests = centroids.select("cluster", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
                               .alias("centroid_sha256"))
    about = inertia.join(digests, "cluster").crossJoin(
        F.broadcast(inertia.agg(F.sum("cluster_inertia").alias("inertia"))))
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat ten words in a row of which benchmark items, and how much."""
    found = decontamination.contamination(*(read_table(spark, folder, t) for t in ("documents", "benchmark")))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))
