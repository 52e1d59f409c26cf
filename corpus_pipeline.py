"""From raw documents to token ids: the stages that prepare a training corpus.

Toxic documents go, one document of each group of near-duplicates stays, secrets are
masked, sources are interleaved to their weights, and the texts become token ids.
Each stage works on all that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempolake.llm.mixing import mixed
from tempolake.llm.pieces import encoded
from tempolake.llm.secrets import masked
from tempolake.llm.simhash import near_duplicate_groups
from tempolake.llm.toxicity import clean, train_toxicity
from tempolake.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that a model learned from ``labels`` doesn't find toxic."""
    return clean(docs, train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, once if its row repeats; rows without an id stay."""
    groups = near_duplicate_groups(docs.where("doc_id is not null"))
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows the new text."""
    out = masked(docs)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text").cast("long")))
    return out


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in an order that interleaves the sources to their weights."""
    return mixed(docs).orderBy("slot", "place").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the texts into token ids; sort by ``position`` for the order in which ``docs`` was written.

    Readers take files by size, so the order of a table of several files is only known from
    the number of the file and the row in it.
    """
    file = F.col("_metadata.file_name")
    place = {
        "_file": F.regexp_extract(file, r"^part-(\d+)", 1).cast("long"),
        "_piece": F.regexp_extract(file, r"-c(\d+)\.", 1).try_cast("long"),
        "_row": F.col("_metadata.row_index"),
    }
    ids = encoded(docs.select("doc_id", "text", *[c.alias(name) for name, c in place.items()]), keep=list(place))
    position = F.struct(*[F.col(name).alias(name[1:]) for name in place])
    return ids.withColumn("position", position).drop(*place)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
