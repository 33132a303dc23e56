"""Corpus operators with production settings over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import (alignment, fingerprints, html, language_model, lines, mixing, packing, phrases, quality,
                           similarity, toxicity, urls, word_encoding)
from callscope.session import new_work_dir
from callscope.sources.tables import table_path

URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
             ("com/de/", "block")]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(doc_id: str, folds: int) -> Column:
    """A fixed pseudo-random fold of each document, from its id alone."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which texts are prose like most of their language, and how long, repetitive and full of symbols is each?"""
    scored = quality.score_quality(read(spark, data_dir, "documents"))
    return scored.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")])


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each text under a model learnt from nine tenths of the documents?"""
    return language_model.score_texts(read(spark, data_dir, "documents"), fold("doc_id", 10) == 0)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page, without everything around it."""
    pages = html.extract_main_text(read(spark, data_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic is each text, judged by sentence scores learnt from document labels?"""
    documents = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.train(toxicity.sample_labelled(documents, labels.where(~held_out)))
    return toxicity.score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.start").alias("worst_start"), F.col("toxicity.end").alias("worst_end"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike are the fingerprints of each text, of an edited form of it, and of the next text?"""
    return fingerprints.compare_edited(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each document's tokens go when all are packed into sequences of 1,024?"""
    packed = packing.pack_documents(read(spark, data_dir, "documents"), packing.read_ranks())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is each page's URL allowed, by the listed rules or by those mined from their verdicts?"""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).select("page_id", "url_filter.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies or near copies of each other?"""
    return similarity.similar_groups(read(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each text when lines that an earlier document holds are dropped?"""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    repeated = lines.LineIndex(spark, new_work_dir(spark, "lines")).add(documents)
    return lines.drop_lines(documents, repeated).select(
        "doc_id", "line_counts.*", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words does the weighted mix of sources take from each document?"""
    return mixing.planned_copies(read(spark, data_dir, "documents")).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How do the tokens of a byte-level and a word-piece tokenizer match on each text, and how usual are the matches?"""
    documents = read(spark, data_dir, "documents")
    aligned = alignment.align_texts(documents, *alignment.read_tokenizers())
    measures = aligned.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256))).drop("groups")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return alignment.join_texts(documents, measures).select("doc_id", *numbers, "groups_sha256").fillna(0, numbers).fillna("", ["groups_sha256"])


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What are each text's token ids, and what do they decode to?"""
    encoded = word_encoding.encode_texts(read(spark, data_dir, "documents"), word_encoding.read_tokenizer())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which phrases of two to four words hold together best in each language?"""
    return phrases.mine_phrases(read(spark, data_dir, "documents"))
