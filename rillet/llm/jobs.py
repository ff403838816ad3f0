"""Corpus jobs: functions of (spark, base_dir) that read the tables and return a result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.common import table
from . import bpe, clusters, contamination, mixing, near, quality, repeats, tokens, topk, toxicity, warc
from .labelled import fold

#: Weights that sources take in turn, the mix's words for each word there is, and the most repeats.
MIX = {"weights": [3, 1, 2], "share": 1.5, "most": 2.0}


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "documents").select(F.col("doc_id").alias("id"), "text")


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "labels").withColumnRenamed("doc_id", "id")


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in ``folder``, by default in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _scored(scores: DataFrame, folds: int, held: int, least: float) -> DataFrame:
    held_out = F.coalesce(fold(F.col("id"), folds) == held, F.lit(False))
    return scores.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels outside a held-out fifth."""
    docs = _docs(spark, base_dir)
    model = toxicity.fit(docs, _labels(spark, base_dir), learn=fold(F.col("_id"), 5) != 0)
    return _scored(toxicity.score(docs, model), 5, 0, 0.5)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labels outside a held-out quarter."""
    docs = _docs(spark, base_dir)
    model = quality.fit(docs, _labels(spark, base_dir), learn=fold(F.col("_id"), 4) != 2)
    return _scored(quality.score(docs, model), 4, 2, 0.7)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = table(spark, base_dir, "documents").select(F.col("doc_id").alias("id"), "source", "text")
    return (mixing.mix(docs, **MIX).withColumnRenamed("id", "doc_id")
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return near.groups(_docs(spark, base_dir)).select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all web pages and list the records that the archives hold."""
    return warc.round_trip(table(spark, base_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier documents, and a digest of the rest."""
    return repeats.without_repeats(_docs(spark, base_dir)).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed",
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as packed token ids and describe each document in the files."""
    return tokens.round_trip(_docs(spark, base_dir), tokenizer_json()).withColumnRenamed("id", "doc_id")


def subword_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents to subword ids, decode them again, and return digests of both."""
    found = bpe.round_trip(_docs(spark, base_dir), tokenizer_json(name="word_bpe_49k.json"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item's word shingles in them."""
    found = contamination.search(_docs(spark, base_dir), table(spark, base_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "shared", "item_shingles",
                        (F.col("shared") / F.col("item_shingles")).alias("containment"))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most similar vectors of every fiftieth vector."""
    vectors = table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = topk.search(vectors, F.col("id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector's cluster and squared distance, with the inertia and a digest of the centroid."""
    vectors = table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    assigned, centroids = clusters.cluster(vectors, k=8, rounds=10, dims=64, scale=1024, seed=3)
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # one row a cluster
    rows = [(number, inertia.get(number, 0), sum(inertia.values()),
             hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
            for number, centroid in enumerate(centroids)]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
