"""Importance resampling: draw the documents that look like a target corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktier.llm.cuts import running_cut
from clicktier.llm.ngrams import NgramRatio, fit_ratio, labelled_sample
from clicktier.llm.texts import score_rows
from clicktier.session import work_area

TARGET_ROWS = 20_000
SEED = 11


def gumbel_noise(seed: int, *columns: str):
    """Standard Gumbel noise that depends only on the given columns."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, model: NgramRatio, share: float, seed: int = SEED) -> DataFrame:
    """Draw ``share`` of the documents without replacement, with odds given by the likelihood ratio.

    Adding Gumbel noise to each log ratio and taking the highest sums is such a
    draw. Returns one row per document: ``log_weight``, the sum ``draw`` and
    ``chosen``. Empty texts have weight 0 (even odds). Repeated rows share their
    noise, so they are chosen together; ties at the cut are all left out.
    """
    scored = score_rows(docs, ["doc_id"], "log_weight double, n_grams long",
                        lambda texts: [model.totals(texts)[0], model.totals(texts)[1].astype("int64")])
    path = work_area(docs.sparkSession, "resample")
    scored.withColumn("draw", F.col("log_weight") + gumbel_noise(seed, "doc_id")).write.mode("overwrite").parquet(path)
    drawn = docs.sparkSession.read.parquet(path).withColumn("rank_key", -F.col("draw"))
    cut = running_cut(drawn.withColumn("one", F.lit(1)), "rank_key", "one", round(share * drawn.count()))
    chosen = F.lit(False) if cut is None else F.col("rank_key") <= cut
    return drawn.withColumn("chosen", chosen).drop("rank_key")


def document_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw as large a share of all documents as is good among the labelled ones.

    The target model learns from at most TARGET_ROWS documents labelled good.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    share = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0] or 0.0
    return resample(docs, fit_ratio(docs, labelled_sample(labels, F.col("quality") == 1, TARGET_ROWS)), share)
