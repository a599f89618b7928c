"""Near-duplicate documents: HyperMinHash candidates, confirmed on whole shingle sets.

Documents with equal shingle sets form a class, of which the smallest id is
compared. Classes that share a band of registers share a bucket. In each bucket
the member that sits in the most and largest buckets leads it: of many edited
copies of one text, the one closest to all. Members are first compared with their
leaders, which joins most of a group by work in proportion to its size. Members
still apart are compared with the likeliest of their bucket by their registers,
and in the end all pairs left that may be similar are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktier.llm.components import connected_components
from clicktier.llm.signatures import REGISTERS, band_keys, estimate, registers, set_keys, shingles
from clicktier.llm.texts import score_rows, text_blocks
from clicktier.session import work_area

MIN_PERCENT = 85
ROW = "document_row"
ERRORS = 4.0
# How often members still apart are compared with their likeliest partner before all other pairs are.
ROUNDS = 2
# Documents in one piece of a crowd when registers are compared.
PIECE_DOCS = 1024
# Shingles in one piece when texts are compared, and what a document counts besides its own.
PIECE, EACH = 1 << 16, 256
# Bytes of text signed at once; sorting their shingles takes some twenty times as much memory.
SIGNED_BYTES = 1 << 20
# One bit per id hash, in rows of the size that Spark's bitmap functions build.
FILTER_BITS, PART_BITS = 1 << 26, 1 << 15


def numbered(docs: DataFrame) -> DataFrame:
    """(ROW, document): the documents with a number for each row, stored so that every later read finds the same numbers."""
    path = work_area(docs.sparkSession, "numbered-documents")
    docs.select(F.monotonically_increasing_id().alias(ROW), F.struct(*docs.columns).alias("document")).write.mode(
        "overwrite").parquet(path)
    return docs.sparkSession.read.parquet(path)


def signed(docs: DataFrame) -> DataFrame:
    """Shingle count, set keys, registers and buckets of every numbered row."""
    def run(texts):
        hashes, counts = shingles(texts)
        codes = registers(hashes, counts)
        keys = band_keys(codes)
        used = keys != 0
        buckets = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(used.sum(axis=1))), pa.int32()),
                                           pa.array(keys[used].view(np.int64)))
        return [counts.astype(np.int64), *set_keys(hashes, counts), [c.tobytes() for c in codes], buckets]

    return score_rows(docs, [ROW, "doc_id"], "n_shingles long, set_a long, set_b long, registers binary, buckets array<bigint>", run,
                      limit=SIGNED_BYTES)


def candidates(classes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """(a, b) pairs of a bucket's leader and its members, once each, unless their sizes rule a link out; and crowds.

    A crowd (lead, doc_id, n_shingles) holds the members of all buckets with the
    same leader that have pairs without it.
    """
    spark, path = classes.sparkSession, work_area(classes.sparkSession, "buckets")
    # Of all other sets, one with a single shingle more is the most similar.
    large = 100 * F.col("n_shingles") >= percent * (F.col("n_shingles") + 1)
    placed = classes.where(large).select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    placed.join(shared, "bucket").write.mode("overwrite").parquet(f"{path}/members")
    crowded = spark.read.parquet(f"{path}/members")
    weight = crowded.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    first = F.min(F.struct(-F.col("weight"), "doc_id", "n_shingles")).alias("first")
    crowded.join(weight, "doc_id").groupBy("bucket").agg(first).select(
        "bucket", F.col("first.doc_id").alias("lead"), F.col("first.n_shingles").alias("size")).write.parquet(f"{path}/leaders")
    led = crowded.join(spark.read.parquet(f"{path}/leaders"), "bucket")
    able = 100 * F.least("size", "n_shingles") >= percent * F.greatest("size", "n_shingles")
    pairs = led.where(able & (F.col("lead") != F.col("doc_id"))).select(
        F.least("lead", "doc_id").alias("a"), F.greatest("lead", "doc_id").alias("b")).distinct()
    return pairs, led.where("members > 2").select("lead", "doc_id", "n_shingles").distinct()


def pieces_of(crowds: DataFrame, cost: Column, limit: int) -> DataFrame:
    """Crowds of several components, cut into pieces (lead, p, q) of documents that cost about ``limit`` together.

    Every document outside a crowd's largest component is ``outer`` in some piece
    with each document of the crowd, so all pairs of two components meet.
    """
    spark, path = crowds.sparkSession, work_area(crowds.sparkSession, "crowds")
    crowds.write.mode("overwrite").parquet(f"{path}/documents")
    crowds = spark.read.parquet(f"{path}/documents")
    largest = F.max(F.struct("cost", "component"))
    crowds.groupBy("lead", "component").agg(F.sum(cost).alias("cost")).groupBy("lead").agg(
        largest["component"].alias("main"), F.ceil(F.sum("cost") / limit).alias("all_parts"),
        F.ceil((F.sum("cost") - F.max("cost")) / limit).alias("outer_parts")).where("outer_parts > 0").write.parquet(f"{path}/cuts")
    p, q = F.pmod(F.xxhash64("doc_id"), "outer_parts"), F.pmod(F.xxhash64("doc_id", F.lit(1)), "all_parts")
    place = lambda p, q, outer: F.struct(p.alias("p"), q.alias("q"), F.lit(outer).alias("outer"))
    inner = F.transform(F.sequence(F.lit(0).cast("long"), F.col("outer_parts") - 1), lambda k: place(k, q, False))
    outer = F.transform(F.sequence(F.lit(0).cast("long"), F.col("all_parts") - 1), lambda k: place(p, k, True))
    places = F.when(F.col("component") == F.col("main"), inner).otherwise(F.concat(inner, outer))
    return crowds.join(spark.read.parquet(f"{path}/cuts"), "lead").select(
        "lead", "doc_id", "n_shingles", "component", F.explode(places).alias("at")).select(
        "lead", "at.*", "doc_id", "n_shingles", "component")


def partners(crowds: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """(lead, doc_id, partner, similarity): each crowd member that may link to another component, with its likeliest partner."""
    def run(table):
        codes = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        names, sizes, ids = (table[c].to_numpy() for c in ("component", "n_shingles", "doc_id"))
        best, partner = np.full(len(ids), -1.0), np.zeros(len(ids), np.int64)
        for x in np.flatnonzero(table["outer"].to_numpy()):
            others = np.flatnonzero((names != names[x]) & (
                100 * np.minimum(sizes, sizes[x]) >= percent * np.maximum(sizes, sizes[x])))
            similarity, able = may_link(codes[others], codes[x], percent)
            others, similarity = others[able], similarity[able]
            if len(others):
                closer = similarity > best[others]
                best[others[closer]], partner[others[closer]] = similarity[closer], ids[x]
                if similarity.max() > best[x]:
                    best[x], partner[x] = similarity.max(), ids[others[similarity.argmax()]]
        found = np.flatnonzero(best >= 0)
        return pa.table({"lead": table["lead"].take(found), "doc_id": ids[found], "partner": partner[found], "similarity": best[found]})

    pieces = pieces_of(crowds, F.lit(1), PIECE_DOCS)
    return pieces.join(signatures, "doc_id").groupBy("lead", "p", "q").applyInArrow(
        run, "lead long, doc_id long, partner long, similarity double")


def linked(outer: np.ndarray, names: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the components of a piece wherever an outer set and another one share ``percent`` of their union."""
    values, ids = np.unique(hashes, return_inverse=True)
    ends, names, links = np.cumsum(sizes), names.copy(), []
    others = np.flatnonzero(~outer)
    held, size = ids[np.repeat(~outer, sizes)], sizes[others]
    starts, marked = np.cumsum(size) - size, np.zeros(len(values), bool)
    for x in np.flatnonzero(outer):
        able = (names[others] != names[x]) & (100 * np.minimum(size, sizes[x]) >= percent * np.maximum(size, sizes[x]))
        if not able.any():
            continue
        own = ids[ends[x] - sizes[x]:ends[x]]
        marked[own] = True
        both = np.add.reduceat(marked[held], starts, dtype=np.int64)
        marked[own] = False
        for name in np.unique(names[others[able & (100 * both >= percent * (size + sizes[x] - both))]]):
            links.append((int(names[x]), int(name)))
            names[names == name] = names[x]
    return links


def all_links(pieces: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components that hold similar texts, from all pairs in each piece."""
    def run(table):
        parts = [shingles(texts) for _, texts in text_blocks(table.to_batches())]
        hashes, sizes = (np.concatenate(x) for x in zip(*parts))
        links = linked(table["outer"].to_numpy(), table["component"].to_numpy(), hashes, sizes, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    texts = rows_of(docs, pieces.select("doc_id").distinct())
    return pieces.join(texts, "doc_id").groupBy("lead", "p", "q").applyInArrow(run, "a long, b long").distinct()


def paired(pairs: DataFrame) -> DataFrame:
    """Ids of the documents in ``pairs``, once each."""
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()


def rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One row of each document in ``ids``, which holds every id once.

    A bitmap of the ids' hashes, 8 MB whatever their number, drops most other
    documents before texts are shuffled to the ids. The last join is no semi join,
    since Spark would run that one before the bitmap.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    part, bit = F.floor(slot / PART_BITS), slot % PART_BITS
    bits = ids.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    able = docs.withColumn("part", part).join(F.broadcast(bits), "part").where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return able.drop("part", "bits").join(ids, "doc_id").dropDuplicates(["doc_id"])


def with_sides(pairs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Pairs with ``column`` of both documents, as left and right."""
    left, right = (rows.select(F.col("doc_id").alias(key), F.col(column).alias(name)) for key, name in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")


def may_link(left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Estimated similarity of pairs of signatures, and whether it is within ERRORS standard errors of the limit, or above."""
    similarity, error = estimate(left, right)
    return similarity, similarity + ERRORS * error >= percent / 100


def likely(pairs: DataFrame, percent: int) -> DataFrame:
    """(a, b, similarity): pairs whose registers leave a link possible."""
    def run(batches):
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                           for c in ("left", "right"))
            similarity, able = may_link(left, right, percent)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(similarity)],
                                             names=["a", "b", "similarity"]).filter(pa.array(able))

    return pairs.mapInArrow(run, "a long, b long, similarity double")


def likeliest(pairs: DataFrame) -> DataFrame:
    """Of (doc_id, partner, similarity) rows, the likeliest partner of each document as a pair (a, b), once each."""
    best = pairs.groupBy("doc_id").agg(F.max_by("partner", F.struct("similarity", "partner")).alias("partner"))
    return best.select(F.least("doc_id", "partner").alias("a"), F.greatest("doc_id", "partner").alias("b")).distinct()


def still_apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) whose documents are in different components."""
    for key in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("node").alias(key), F.col("component").alias(f"of_{key}")), key, "left")
    return pairs.where(~F.coalesce("of_a", "a").eqNullSafe(F.coalesce("of_b", "b"))).select("a", "b")


def confirmed(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts whose whole shingle sets share ``percent`` of their union."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                (left, sizes), (right, others) = (shingles(part.column(c).cast(pa.binary()).to_pylist()) for c in ("left", "right"))
                sets = zip(np.split(left, np.cumsum(sizes)[:-1]), np.split(right, np.cumsum(others)[:-1]))
                both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in sets])
                yield part.select(["a", "b"]).filter(pa.array(100 * both >= percent * (sizes + others - both)))

    return pairs.mapInArrow(run, "a long, b long")


def linked_groups(classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all documents with a link."""
    spark, path = classes.sparkSession, work_area(classes.sparkSession, "links")
    signatures = classes.select("doc_id", "registers")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def confirm(pairs: DataFrame) -> DataFrame:
        return confirmed(with_sides(pairs, rows_of(texts, paired(pairs)), "text"), percent)

    compared, crowds = candidates(classes, percent)
    pairs, crowds = stored(compared, "pairs"), stored(crowds, "crowds")
    near = stored(likely(with_sides(pairs, rows_of(signatures, paired(pairs)), "registers"), percent), "near")
    first = stored(likeliest(near.select(F.col("a").alias("doc_id"), F.col("b").alias("partner"), "similarity").unionByName(
        near.select(F.col("b").alias("doc_id"), F.col("a").alias("partner"), "similarity"))), "first")
    links = stored(confirm(first), "first-links")
    rest = stored(still_apart(near.join(first, ["a", "b"], "left_anti"), connected_components(links)), "rest")
    links = stored(links.unionByName(confirm(rest)), "links")
    for step in range(ROUNDS + 1):
        groups = connected_components(links)
        apart = crowds.join(groups, F.col("doc_id") == F.col("node"), "left").select(
            "lead", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
        able = stored(partners(apart, signatures, percent), f"partners-{step}")
        if step < ROUNDS:
            more = confirm(stored(likeliest(able), f"pairs-{step}"))
        else:
            members = apart.join(able.select("lead", "doc_id").distinct(), ["lead", "doc_id"], "left_semi")
            more = all_links(stored(pieces_of(members, F.col("n_shingles") + EACH, PIECE), "pieces"), texts, percent)
        links = stored(links.unionByName(more), f"links-{step}")
    return connected_components(links)


def row_groups(docs: DataFrame, percent: int) -> DataFrame:
    """Shingles in its set, group id and whether it is kept, for every row of ``numbered`` documents.

    Rows are compared by their numbers, which stand in for ids until groups are named.
    """
    spark, path = docs.sparkSession, work_area(docs.sparkSession, "near-duplicates")
    docs = docs.select(ROW, F.col("document.doc_id").cast("long").alias("doc_id"), F.col("document.text").alias("text"))
    signed(docs).write.mode("overwrite").parquet(f"{path}/signed")
    # Texts without words are equal only under the same id.
    bare, nameless = F.col("n_shingles") == 0, F.col("doc_id").isNull()
    rows = spark.read.parquet(f"{path}/signed").withColumns({
        "set_a": F.when(bare, F.coalesce("doc_id", ROW)).otherwise(F.col("set_a")),
        "set_b": F.when(bare, nameless.cast("long")).otherwise(F.col("set_b"))})
    rows.groupBy("set_a", "set_b").agg(
        F.min(F.struct(nameless.alias("nameless"), "doc_id", ROW)).alias("best"), F.count("*").alias("copies")).select(
        "set_a", "set_b", "best", "copies", F.col(f"best.{ROW}").alias("first")).write.mode("overwrite").parquet(f"{path}/first")
    first = spark.read.parquet(f"{path}/first")
    by_row = rows.where("n_shingles > 0").select(F.col(ROW).alias("doc_id"), "n_shingles", "registers", "buckets")
    classes = by_row.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    groups = linked_groups(classes, docs.select(F.col(ROW).alias("doc_id"), "text"), percent)
    first.join(groups, F.col("first") == F.col("node"), "left").where("copies > 1 OR component IS NOT NULL").select(
        "set_a", "set_b", "best", F.coalesce("component", "first").alias("group")).write.mode("overwrite").parquet(f"{path}/moved")
    moved = spark.read.parquet(f"{path}/moved")
    tops = moved.groupBy("group").agg(F.min("best").alias("top"))
    return rows.join(moved.join(tops, "group").select("set_a", "set_b", "top"), ["set_a", "set_b"], "left").select(
        ROW, "doc_id", "n_shingles", F.when(F.col("top").isNull(), F.col("doc_id")).otherwise(F.col("top.doc_id")).alias("component_id"),
        F.coalesce(F.col(ROW) == F.col(f"top.{ROW}"), F.lit(True)).alias("kept"))


def duplicate_groups(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: shingles in its set, its group's smallest id, and whether it is the one that is kept.

    Exactly one row of each group is kept, also where ids are repeated or missing.
    Texts without words have no shingles and stand alone, except for repeated rows
    of one id. Groups in which no row has an id have no group id.
    """
    return row_groups(numbered(docs.select("doc_id", "text")), percent).drop(ROW)


def keep_one(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """The documents, with all columns, without those that repeat another; of each group, a row with the smallest id stays."""
    held = numbered(docs)
    return held.join(row_groups(held, percent).where("NOT kept").select(ROW), ROW, "left_anti").select("document.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
