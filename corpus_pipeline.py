"""From raw documents to packed token sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; the
last returns the packed pieces. Between stages the documents are written to the
shared work folder, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import lines, mixing, packing, quality, similarity
from callscope.llm.rows import ROW_KEY, with_row_keys
from callscope.session import new_work_dir
from callscope.sources.tables import table_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
USED = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_columns(stage: Stage) -> Stage:
    """Hand a stage its documents with all other columns renamed, so that none clashes with the stage's own."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        plain = [c if c in USED else f"other_{k}" for k, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*plain), data_dir).select(*plain).toDF(*docs.columns)
    return run_stage


@keeps_columns
def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; null and empty texts do, repeated rows are judged alike."""
    return quality.score_quality(docs).where("quality.kept").select(*docs.columns)


@keeps_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave each repeated line only in the first document that holds it."""
    repeated = lines.LineIndex(spark, new_work_dir(spark, "lines")).add(docs)
    kept = lines.drop_lines(docs, repeated)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


@keeps_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of similar texts: that of the smallest doc_id, null last. Texts without words all stay."""
    keyed = with_row_keys(docs)
    groups = similarity.similar_groups(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text")).select(
        F.col("doc_id").alias("member"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "member"))["member"]
    kept = (groups.join(keyed.select(ROW_KEY, "doc_id"), F.col("member") == F.col(ROW_KEY))
            .groupBy("component_id").agg(first.alias("first")))
    return keyed.join(kept, F.col(ROW_KEY) == F.col("first"), "left_semi").select(*docs.columns)


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often as their source's weight asks. Repeated rows each count; a null source is one, too."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1,024; an empty or null text is its end token alone."""
    return packing.pack_documents(docs, packing.read_ranks(), keep_words=False)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("n-gram jaccard join", drop_near_copies),
    ("mix sources", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
