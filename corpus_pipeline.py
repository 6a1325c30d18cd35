"""Turn a raw document table into training batches, one stage after the other.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run``
writes what a stage returns to the shared folder and reads it back as the next
one's input, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.llm.expressions import word_count
from tickertide.llm.mixing import mix_sources
from tickertide.llm.near_duplicates import near_duplicates
from tickertide.llm.packing import pack_documents
from tickertide.llm.secrets import mask_secrets
from tickertide.llm.toxicity import fit_toxicity, score_toxicity
from tickertide.llm.work import cut
from tickertide.session import prepare


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that a model fitted to the labelled ones finds clean.

    A null or empty text is judged like one without known words, which is clean as a rule.
    """
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id; rows without an id come last.

    Of rows with the same id and text one stays.  Texts that are null, empty or
    without words have no other copies.
    """
    # Ids can be missing or repeated, so a document is told by its id and text together.
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("\n"), F.coalesce("text", F.lit("")))
    keys = docs.select(key.alias("key"), F.col("doc_id").alias("id"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "key"))
    kept = groups.join(keys, "key").groupBy("component_id").agg(first.alias("first")).select("first.key")
    # The rows travel once: the last step finds those with equal keys already together.
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row")).join(kept, "key", "left_semi")
    return rows.dropDuplicates(["key"]).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mask.

    Null and empty texts stay as they are.
    """
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target shares; a document taken twice becomes two rows.

    A null or empty text takes nothing of its source's share and stays.
    """
    # The row travels as one value, so that its own columns can have any name.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(rows).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give each document its place in a training batch of similar lengths.

    A null or empty text has no tokens and goes into the shortest bucket.
    """
    return pack_documents(docs.withColumn("n_tokens", word_count(F.col("text"))))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("secrets", hide_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = prepare(spark).read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
