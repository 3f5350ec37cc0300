"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the mix by its weight, but never more than a set
number of times its own size.  Its target over its size is how often its words
are due on average.  Documents that are preferred (by default longer ones) are
due more often than others of their source, so that the source still comes to its target.

The whole part of what a document is due is taken for certain, and the rest is its inclusion
probability.  Documents are ranked by their random odds divided by their inclusion odds, and the
lowest ranks are taken until the words due are reached.  A document too long for the words still due is
passed over for shorter ones that follow.  Random numbers come from hashes of the rows, so reruns agree.

Ranks are cut without ordering a whole source in one task: words are summed per
rank bin first, and only the bin that holds the cut is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.session import scratch_path
from brickyard.sources.tables import load_table

WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MOST_COPIES = 2.0
RANK_BINS = 4096
USUAL_WORDS = 300  # a text of this length is preferred half as much as an endless one
STEPS = 1000  # preferences are rounded to whole steps, so that their sums do not depend on the order of rows
TINY = 1e-9
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; none if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_unit(*columns: Column, seed: int = 17) -> Column:
    """A number strictly between 0 and 1 that depends only on the row's values."""
    bits = F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 12)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """``sizes``, one row per source with its ``source_size``, with the source's ``target`` added.

    Sources in code point order (null last) take the weights in turn.  A common level ``l`` gives
    every source ``min(l * weight, most * size)``, which is where resharing the excess ends.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    rows = rows.withColumn("ceiling", F.col("source_size") * F.lit(float(most)))
    # Sources reach their ceilings in the order of ceiling / weight; the level is set by those that do not.
    by_level = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(F.lit(0))
    wanted = F.sum("source_size").over(everyone) * F.lit(float(share))
    left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (wanted - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))) / left
    rows = rows.withColumn("level", level)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("ceiling"), F.col("level"))).over(everyone)
    target = F.least(F.col("ceiling"), F.coalesce(open_level * F.col("weight"), F.col("ceiling")))
    return rows.select(*sizes.columns, target.alias("target"))


def _placed(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the figures of their source, whole copies, inclusion probability and place in the drawing order."""
    copies = F.col("_mix_ratio") + F.col("_mix_spread") * (F.col("_mix_lean") - F.col("_mix_mean_lean")) / STEPS
    unit, chance = F.col("_mix_key.unit"), F.col("_mix_chance")
    rank = unit / (1 - unit) / (chance / (1 - chance))
    place = F.struct(F.floor(rank / (1 + rank) * RANK_BINS).cast("int").alias("bin"), rank.alias("rank"), F.col("_mix_key.tie").alias("tie"))
    return rows.join(sources, F.col("_mix_source").eqNullSafe(F.col("_mix_s")), "left") \
        .withColumn("_mix_whole", F.when(F.col("_mix_size") > 0, F.floor(copies + TINY))) \
        .withColumn("_mix_chance", copies - F.col("_mix_whole")) \
        .withColumn("_mix_place", F.when(chance > TINY, place))


def _cut(ranked: DataFrame, due: DataFrame) -> DataFrame:
    """Per source ``s`` with words ``due``: the last place up to which documents fit, and the words then still due."""
    ranked = ranked.select(F.col("_mix_source").alias("source"), F.col("_mix_size").alias("size"), F.col("_mix_place").alias("place"))
    bins = ranked.groupBy("source", F.col("place.bin").alias("bin")).agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    last = bins.join(due, F.col("source").eqNullSafe(F.col("s"))).where("before < due") \
        .groupBy("s", "due").agg(F.max(F.struct("bin", "before")).alias("last")).select("s", "due", "last.*")
    inside = ranked.join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("place.bin") == F.col("bin")))
    # Equal rows have one place and are counted together.
    order = Window.partitionBy("s").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("upto", F.col("before") + F.sum("size").over(order))
    fits = F.col("upto") <= F.col("due")
    start = F.struct(F.col("bin"), F.lit(-1.0).alias("rank"), F.lit(0).cast("long").alias("tie"))
    return inside.groupBy("s").agg(
        F.coalesce(F.max(F.when(fits, F.col("place"))), F.first(start)).alias("cut"),
        F.first(F.col("due") - F.col("before")).alias("open"), F.max(F.when(fits, F.col("upto") - F.col("before"))).alias("taken")) \
        .select("s", "cut", (F.col("open") - F.coalesce("taken", F.lit(0))).alias("gap"))


def _drawn() -> Column:
    """Whether a document gets one more than its whole copies."""
    place = F.col("_mix_place")
    later = (F.col("_mix_size") <= F.col("_mix_gap")) & (place <= F.col("_mix_later_cut"))
    return F.coalesce(place <= F.col("_mix_cut"), F.lit(False)) | F.coalesce(later, F.lit(False))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _with(sources: DataFrame, found: DataFrame, **names: str) -> DataFrame:
    """``sources`` with columns of ``found`` under new names, matched by source."""
    found = found.select(F.col("s").alias("_found"), *[F.col(old).alias(f"_mix_{new}") for new, old in names.items()])
    return sources.join(found, F.col("_mix_s").eqNullSafe(F.col("_found")), "left").drop("_found")


def _sources(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Per source its target, how its documents' copies follow from their preference, and where the drawing ends."""
    totals = sizes.groupBy(F.col("_mix_source").alias("source")).agg(
        F.sum("_mix_size").alias("source_size"), F.sum(F.col("_mix_size") * F.col("_mix_lean")).alias("lean"))
    ratio = F.col("target") / F.col("source_size")
    # With this spread no document is due less than nothing or more than ``most`` copies.
    sources = _stored(source_targets(totals, weights, share, most).where("source_size > 0").select(
        F.col("source").alias("_mix_s"), F.col("source_size").alias("_mix_source_size"), F.col("target").alias("_mix_target"),
        ratio.alias("_mix_ratio"), F.greatest(F.lit(0.0), F.least(ratio, most - ratio)).alias("_mix_spread"),
        (F.col("lean") / F.col("source_size")).alias("_mix_mean_lean")), "mix-targets")

    placed = _placed(sizes, sources)
    certain = F.sum(F.col("_mix_whole") * F.col("_mix_size"))
    due = placed.where("_mix_size > 0").groupBy(F.col("_mix_source").alias("s")).agg(
        (F.first("_mix_target") - certain).alias("due")).where("due > 0")
    ranked = placed.where("_mix_place is not null")
    sources = _stored(_with(sources, _cut(ranked, due), cut="cut", gap="gap"), "mix-cuts")

    beyond = _placed(sizes, sources).where("_mix_place > _mix_cut")
    gaps = sources.where("_mix_gap > 0").select(F.col("_mix_s").alias("s"), F.col("_mix_gap").alias("due"))
    later = _cut(beyond.where("_mix_size <= _mix_gap"), gaps)
    sources = _stored(_with(sources, later, later_cut="cut", later_gap="gap"), "mix-later-cuts")

    # One more document closes the gap if that brings the source nearer to its target.
    gap = F.coalesce("_mix_later_gap", "_mix_gap")
    off = F.abs(F.col("_mix_size") - gap)
    closing = _placed(sizes, sources).where(F.col("_mix_place").isNotNull() & ~_drawn() & (off < gap)) \
        .groupBy(F.col("_mix_source").alias("s")).agg(F.min(F.struct(off.alias("off"), F.col("_mix_place").alias("place"))).alias("nearest")) \
        .select("s", "nearest.place")
    return _stored(_with(sources, closing, closing="place"), "mix-choices")


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE, most: float = MOST_COPIES,
                preference: Column | None = None) -> DataFrame:
    """``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_copies`` added.

    ``mix_copies`` says how often the mix takes the row, between zero and ``most`` times.  ``preference``, from 0 to 1, says
    which documents of a source are taken rather than others; null counts as 0.  By default it rises with the number of words.

    Rows without words are sized 0, and those of a source without any word are not taken.  Repeated rows
    count each on its own; equal rows in one rank are taken together.  Null sources form one source.
    """
    text, size = F.col(text_column), F.col("_mix_size")
    wanted = size / (size + USUAL_WORDS) if preference is None else preference.cast("double")
    lean = F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(wanted, F.lit(0.0)))) * STEPS)
    key = F.struct(random_unit(F.col(id_column), F.xxhash64(text)).alias("unit"),
                   F.xxhash64(text, F.col(id_column)).alias("tie"))
    rows = docs.withColumn("_mix_source", F.col(source_column)).withColumn("_mix_key", key) \
        .withColumn("_mix_size", word_count(text)).withColumn("_mix_lean", lean)
    sizes = _stored(rows.select("_mix_source", "_mix_key", "_mix_size", "_mix_lean"), "mix-sizes")
    placed = _placed(rows, _sources(sizes, weights, share, most))
    drawn = _drawn() | F.coalesce(F.col("_mix_place") == F.col("_mix_closing"), F.lit(False))
    return placed.select(
        *[F.col(f"`{c}`") for c in docs.columns], F.col("_mix_size").alias("mix_size"),
        F.coalesce(F.col("_mix_source_size"), F.lit(0)).cast("long").alias("mix_source_size"),
        F.coalesce(F.col("_mix_target"), F.lit(0.0)).alias("mix_target"),
        F.coalesce(F.col("_mix_whole") + drawn.cast("int"), F.lit(0)).cast("int").alias("mix_copies"))


def repeated_documents(docs: DataFrame, **columns) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with its columns unchanged."""
    mixed = mix_sources(docs, **columns)
    return mixed.where("mix_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))) \
        .select(*[F.col(f"`{c}`") for c in docs.columns])


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_copies") * F.col("mix_size")).cast("long").alias("taken"))
