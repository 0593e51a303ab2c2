"""Turn raw documents into mixed token files: the stages, and a function that runs them.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again for the next one.  All stages but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmetrics.llm import contamination, mixing, similarity, token_codes, toxicity
from playmetrics.llm.queries import table, tokenizer_path
from playmetrics.session import materialize, scratch_path, sized_broadcast


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the documents whose doc_id is in ``ids``; those without a doc_id stay."""
    ids = sized_broadcast(materialize(ids.select(F.col("doc_id").alias("_id")).distinct()))
    return docs.join(ids, F.col("doc_id") == F.col("_id"), "left_anti")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs``, read from files, with ``_place``: a number from each row's file and place in it."""
    paths = docs.select(F.col("_metadata.file_path").alias("_path")).distinct()
    files = materialize(paths.select("_path", F.row_number().over(Window.orderBy("_path")).alias("_file")))
    placed = docs.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_index"))
    number = F.shiftleft(F.col("_file").cast("long"), 40) + F.col("_index")
    return placed.join(F.broadcast(files), "_path").select(*docs.columns, number.alias("_place"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score under 0.5 for toxicity."""
    score = toxicity.train_scorer(docs, table(spark, data_dir, "labels"))
    rows = docs.select(F.struct("*").alias("_row"), "text")
    return score(rows, "_row").where("score < 0.5").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of similar documents, one row: the first of those with the smallest doc_id."""
    rows = _numbered(docs)
    groups = similarity.similar_groups(rows, words=5, percent=80, key="_place").where("n_shingles > 0")
    groups = materialize(groups.select("_place", "component_id"))
    shared = sized_broadcast(materialize(groups.where("component_id <> _place").select("component_id").distinct()))
    members = materialize(groups.join(shared, "component_id", "left_semi").join(rows.select("_place", "doc_id"), "_place"))
    stays = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_place"))["_place"].alias("_place"))
    dropped = sized_broadcast(materialize(members.select("_place").join(stays, "_place", "left_anti")))
    return rows.join(dropped, "_place", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    found = contamination.find_passages(docs, table(spark, data_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents in mixed order, which the order of files and rows keeps."""
    mixed = mixing.mix_sources(docs, mixing.tempered_weights(mixing.source_sizes(docs)))
    return mixed.select(docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files in the order of ``docs``' files and rows; returns where each document lies."""
    placed = docs.select("doc_id", "text", "_metadata.file_name", "_metadata.row_index")
    return token_codes.encode_documents(placed, tokenizer_path(), order=["file_name", "row_index"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("mix of sources", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs, folder = table(spark, data_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
