"""Jobs over the corpus tables: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.llm.centroids import centroid_digests, cluster_vectors
from tickertide.llm.expressions import word_count
from tickertide.llm.language_model import score_texts
from tickertide.llm.languages import fit_languages, predict_languages
from tickertide.llm.mixing import mix_sources
from tickertide.llm.near_duplicates import near_duplicates
from tickertide.llm.neighbours import nearest_neighbours
from tickertide.llm.packing import pack_documents
from tickertide.llm.page_text import extract_text
from tickertide.llm.quality_rules import measure
from tickertide.llm.secrets import find_secrets
from tickertide.llm.suffix_dedup import remove_repeated_passages
from tickertide.llm.token_alignment import summarise_alignment
from tickertide.llm.toxicity import fit_toxicity, score_toxicity
from tickertide.llm.work import cut
from tickertide.session import prepare


BASIC_KINDS = ("assign", "access", "hex")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 50-byte passages of earlier ones, and a digest of the rest."""
    cleaned = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measures of each document and whether the rules keep it."""
    quality = F.col("quality")
    base_failed = (quality["n_words"] < 10) | (100 * quality["n_repeat_words"] > 20 * quality["n_words"])
    return (
        measure(_table(spark, tables_dir, "documents").select("doc_id", "text"))
        .select("doc_id", "quality")
        .select(
            "doc_id",
            *[quality[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            base_failed.alias("base_failed"),
            (~base_failed & (F.size(quality["failed"]) == 0)).alias("kept"),
            quality["failed"].alias("failed_rules"),
        )
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's size and target."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(cut(docs, "document-sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def length_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch and place of each document in training batches of similar lengths."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", word_count(F.col("text")).alias("n_tokens"))
    return pack_documents(cut(docs, "document-lengths"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets found in each document, counted for the basic kinds, with all their spans."""
    found = find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    secrets = F.col("secrets")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASIC_KINDS],
        F.sha2(listed(F.filter(secrets, lambda s: s["kind"].isin(*BASIC_KINDS))), 256).alias("base_sha256"),
        listed(secrets).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document by a model that never saw a fifth of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, and the one document kept of each."""
    found = near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a language model of four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = score_texts(_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page, without menus, adverts and the like."""
    return extract_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def token_alignment(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in each document; the folder defaults to TOKENIZER_DIR."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    return summarise_alignment(_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each vector, with how far its members lie from the centroid."""
    vectors = _table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    clustered, centroids = cluster_vectors(vectors, F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256))
    sums = {row["cluster"]: row["inertia"] for row in clustered.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(n, sums.get(n, 0), sum(sums.values()), digest) for n, digest in enumerate(centroid_digests(centroids))]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clustered.withColumnRenamed("id", "vec_id").join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", *totals.columns[1:])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that never saw a third of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    told = predict_languages(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out)))
    return told.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("certainty").alias("score"))
