"""Mix sources to target weights by weighted fair queueing, with built-in functions only.

Every source queues its documents in a hashed order. A document's finish time is
the words of its source up to and including it, divided by the source's target;
a second copy finishes one source length later. All copies in order of finish
time, cut where the budget is spent, take each source near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktier.llm.cuts import running_cut
from clicktier.llm.texts import WORD
from clicktier.session import work_area

PIECES = 4096
TURN_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_COPIES = 2
SEED = 5


def word_count(text: str = "text") -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: DataFrame | None = None, budget_share: float = BUDGET_SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source: its size and its target, a share of the budget by weight, at most ``max_copies`` sizes.

    ``weights`` holds (source, weight); without it, sources in code-point order,
    null last, weigh 5, 2, 1, repeating. What a full source cannot take is
    shared among the others by weight: with sources sorted by the level at which
    they fill up, the common level is where the rest of the budget meets the rest
    of the weights. Works on one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(TURN_WEIGHTS)
        sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, TURN_WEIGHTS)), (turn + 1).cast("int")))
    else:
        given = weights.select(F.col("source").alias("named"), "weight").where("weight > 0").dropDuplicates(["named"])
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    everything = Window.partitionBy()
    by_level = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    most = F.col("source_size") * max_copies
    budget = F.sum("source_size").over(everything) * F.lit(budget_share)
    filled = sources.withColumn("fills_at", most / F.col("weight")).withColumn(
        "level", (budget - F.coalesce(F.sum(most).over(before), F.lit(0))) / F.sum("weight").over(after))
    level = F.max(F.when(F.col("level") < F.col("fills_at"), F.col("level"))).over(everything)
    return filled.withColumn("common", level).select(
        "source", "source_size", F.when(F.col("level") < F.col("fills_at"), F.col("weight") * F.col("common"))
        .otherwise(most).cast("double").alias("target"))


def _queue_name() -> Column:
    """A name for each source that is never null."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _placed(sized: DataFrame, seed: int = SEED) -> DataFrame:
    """Documents with their queue, their place in it and the piece of the queue that holds the place."""
    return sized.withColumn("queue", _queue_name()).withColumn("place", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "piece", F.shiftright("place", 64 - (PIECES.bit_length() - 1)))


def queued(sized: DataFrame, targets: DataFrame, offsets: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    """Documents with ``reached``: the words of their source up to and including them, in hashed order.

    The order is cut into PIECES ranges of the hash, so that a source of any
    share spreads over many tasks; the running total of a range starts from the
    summed sizes of the ranges before it.
    """
    placed = _placed(sized, seed)
    offsets = piece_offsets(placed) if offsets is None else offsets
    starts = offsets.join(targets.withColumn("queue", _queue_name()).drop("source"), "queue")
    inside = Window.partitionBy("queue", "piece").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    return (placed.withColumn("inside", F.sum("size").over(inside)).join(starts, ["queue", "piece"])
            .withColumn("reached", F.col("start") + F.col("inside")).drop("queue", "place", "piece", "start", "inside"))


def piece_offsets(placed: DataFrame) -> DataFrame:
    """Words of a queue before each of its pieces."""
    before = Window.partitionBy("queue").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    return placed.groupBy("queue", "piece").agg(F.sum("size").alias("words")).select(
        "queue", "piece", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))


def finish_times(max_copies: int = MAX_COPIES) -> Column:
    """Finish time of each copy of a queued document; null where the target is 0."""
    return F.transform(F.sequence(F.lit(0), F.lit(max_copies - 1)), lambda copy: F.try_divide(
        F.col("reached") + copy * F.col("source_size"), F.col("target")))


def finish_cut(queue: DataFrame, budget_share: float = BUDGET_SHARE, max_copies: int = MAX_COPIES) -> float:
    """The finish time at which the copies taken so far have spent the budget."""
    total = queue.agg(F.sum("size")).first()[0] or 0
    copies = queue.select("size", F.explode(finish_times(max_copies)).alias("finish"))
    cut = running_cut(copies, "finish", "size", budget_share * total)
    return -1.0 if cut is None else cut


def sized_documents(docs: DataFrame, label: str) -> DataFrame:
    """(doc_id, source, size) of every document, written once so that texts are read once."""
    path = work_area(docs.sparkSession, label)
    docs.select("doc_id", "source", word_count().alias("size")).write.mode("overwrite").parquet(path)
    return docs.sparkSession.read.parquet(path)


def mix_plan(sized: DataFrame, weights: DataFrame | None = None, budget_share: float = BUDGET_SHARE,
             max_copies: int = MAX_COPIES) -> DataFrame:
    """Each document's size, its source's size and target, and the words of it that the mix takes.

    Sources, null included, mix as any other; empty texts take nothing. Repeated
    rows queue one by one. The same input gives the same mix.
    """
    path = work_area(sized.sparkSession, "mix-queue")
    queued(sized, source_targets(sized, weights, budget_share, max_copies)).write.mode("overwrite").parquet(path)
    queue = sized.sparkSession.read.parquet(path)
    cut = finish_cut(queue, budget_share, max_copies)
    copies = F.size(F.filter(finish_times(max_copies), lambda finish: finish <= cut))
    return queue.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("size") * copies).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, budget_share: float = BUDGET_SHARE,
                  max_copies: int = MAX_COPIES) -> DataFrame:
    """The mixed corpus: documents with all their columns, repeated as the mix repeats them, in mixed order.

    Only the narrow columns are used to find the cut; texts move once to their
    place in the queue and once into the final order. Documents without words are
    left out.
    """
    sized = sized_documents(docs, "mix-sizes")
    targets = source_targets(sized, weights, budget_share, max_copies)
    cut = finish_cut(queued(sized, targets), budget_share, max_copies)
    row = docs.select("doc_id", "source", word_count().alias("size"), F.struct(*docs.columns).alias("row"))
    placed = queued(row.where("size > 0"), targets, piece_offsets(_placed(sized))).select(
        "row", F.explode(finish_times(max_copies)).alias("finish")).where(F.col("finish") <= cut)
    return placed.repartitionByRange("finish").sortWithinPartitions("finish").select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_plan(sized_documents(docs, "mix-sizes")).drop("source")
