"""Mix sources to target weights by systematic sampling.

Within a source the documents' expected copies are laid end to end, one random
offset is added, and a document is emitted once for each integer boundary its
stretch crosses. Documents are laid out by size, so that a source's taken words
miss their target by no more than its longest document. Positions come from a
small histogram of sizes, not from one sorted run of a source, so a source may
hold any share of the rows. Of a few random offsets a source keeps the one whose
words come nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callscope.llm.rows import ROW_KEY, with_row_keys
from callscope.llm.text import WORD_PATTERN
from callscope.session import new_work_dir

MAX_REPEATS = 3
SLICES = 256


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Target size of each source: all sizes shared by weight, none above ``MAX_REPEATS`` times its own.

    Sources take the weights in turn, ordered by code point, null last. What a
    capped source can't take is shared again by weight among the others. Works
    on one row a source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = MAX_REPEATS * F.col("source_size")
    # Sources fill up in order of cap per weight: those before the first that stays below its cap are full.
    order = Window.orderBy((cap / F.col("weight")), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    left = total - F.coalesce(F.sum(cap).over(before), F.lit(0))
    level = left / F.sum("weight").over(rest)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))).over(Window.partitionBy())
    return (sources.withColumn("weight", weight).withColumn("level", level).withColumn("open_level", open_level)
            .select("source", "source_size", F.least(cap.cast("double"), F.coalesce(
                F.col("open_level") * F.col("weight"), cap.cast("double"))).alias("target")))


def planned_copies(documents: DataFrame, seed: int = 0, weights: tuple[int, ...] = (1, 2, 3), keys: tuple[str, ...] = ()) -> DataFrame:
    """One row a document: doc_id, source, size, source_size, target, copies, and the columns in ``keys``.

    Size is the number of words; a null text has none. An empty source has
    target 0 and its documents are taken no times. Equal rows each count.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "document-sizes")
    slice_of = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLICES)).cast("int")
    (documents.select("doc_id", *keys, F.col("source").cast("string").alias("source"),
                      F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0))
                      .cast("long").alias("size"))
     .withColumn("slice", slice_of).write.parquet(path))
    sizes = spark.read.parquet(path)
    targets = source_targets(sizes, weights)
    # Rows ahead of a document: those of smaller sizes, of earlier slices of its size, and in its own slice.
    slices = sizes.groupBy("source", "size", "slice").agg(F.count("*").alias("n"))
    same_size = Window.partitionBy("source", "size").orderBy("slice")
    slices = slices.withColumn("ahead", F.sum("n").over(same_size) - F.col("n"))
    by_size = sizes.groupBy("source", "size").agg(F.count("*").alias("n"))
    smaller = F.sum("n").over(Window.partitionBy("source").orderBy("size")) - F.col("n")
    slices = (slices.alias("a").join(by_size.withColumn("smaller", smaller).alias("b"),
                                     F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.size") == F.col("b.size")))
              .select(F.col("a.source").alias("s"), F.col("a.size").alias("z"), F.col("a.slice").alias("c"),
                      (F.col("a.ahead") + F.col("smaller")).alias("ahead")))
    row = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("doc_id", *keys)) - 1
    placed = (sizes.withColumn("row", row)
              .join(slices, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("slice") == F.col("c")))
              .join(targets.withColumnRenamed("source", "t"), F.col("source").eqNullSafe(F.col("t"))))
    path = new_work_dir(spark, "document-places")
    placed.select("doc_id", *keys, "source", "size", "source_size", "target",
                  (F.col("ahead") + F.col("row")).alias("position")).write.parquet(path)
    placed = spark.read.parquet(path)

    def copies(offset: Column) -> Column:
        share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        crossed = F.floor(offset + (F.col("position") + 1) * share) - F.floor(offset + F.col("position") * share)
        return F.least(crossed, F.lit(MAX_REPEATS)).cast("long")

    # Documents are laid out by size, so what one offset takes misses the target by little more than the longest document.
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return placed.select("doc_id", "source", "size", "source_size", "target", copies(offset).alias("copies"), *keys)


def mix_sources(documents: DataFrame, seed: int = 0, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The mix itself: each document's row as often as it was taken. Repeated rows and those without doc_id each count."""
    keyed = with_row_keys(documents)
    taken = planned_copies(keyed, seed, weights, (ROW_KEY,)).where("copies > 0").select(F.col(ROW_KEY).alias("taken_key"), F.col("copies").alias("taken_copies"))
    columns = [F.col(f"`{c}`") for c in documents.columns]
    return (keyed.join(taken, F.col(ROW_KEY) == F.col("taken_key"))
            .withColumn("taken_key", F.explode(F.sequence(F.lit(1), F.col("taken_copies")))).select(*columns))
