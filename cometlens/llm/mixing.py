"""Mixing sources to target weights along a time-varying curriculum.

Every source has a weight that runs linearly from a start to an end value over
the training run.  The integral of that schedule gives the source's share of all
words.  Its documents are laid out in a fixed pseudo-random order; the schedule's
cumulative demand, inverted at each document's place in that order, gives the
moment of the run at which the document is read.

Running totals never gather a source in one task: a source is split into bins by
a hash of the document id, bins are summed first, and only the few thousand bin
totals of a source are added up in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cometlens.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"

# A source is repeated at most this many times.
MOST_EPOCHS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rotating_schedule(sources: DataFrame) -> DataFrame:
    """Mean weights 1, 2, 3, 1, ... by source name, null last; every other source fades in, the rest fade out."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.pmod(rank - 1, F.lit(3)) + 1
    tilt = F.when(rank % 2 == 0, 0.5).otherwise(-0.5)
    return sources.withColumns({"start_weight": weight * (1 - tilt), "end_weight": weight * (1 + tilt)})


def source_targets(sources: DataFrame) -> DataFrame:
    """Share all words among sources by mean weight, none above ``MOST_EPOCHS`` times its size.

    With sources in order of cap over weight, those below a common level are at
    their cap.  The level that spends the total is the largest one reached when
    the first k sources are capped, for any k.
    """
    weight = (F.col("start_weight") + F.col("end_weight")) / 2
    cap = MOST_EPOCHS * F.col("source_size")
    by_fill = Window.orderBy(cap / weight, F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    levels = sources.withColumn("level", left / F.sum(weight).over(after))
    target = F.least(cap.cast("double"), weight * F.max("level").over(everything))
    return levels.withColumn("target", target).drop("level")


def curriculum_mix(docs: DataFrame, schedule=rotating_schedule, bins: int = 4096) -> DataFrame:
    """Decide how many words of each document the mix takes, and when.

    Reads ``doc_id``, ``source`` and ``text`` and ignores other columns.  A null
    text has size 0; null is a source of its own.  ``schedule`` adds
    ``start_weight`` and ``end_weight`` (positive) to one row per source.
    A source whose target exceeds its size is repeated whole; the remainder goes
    to its first documents in pseudo-random order, the last of them in part.
    Rows that repeat a ``doc_id`` are documents of their own.  An empty table
    gives an empty result.

    Returns ``doc_id, source, size, source_size, target, taken, first_position``
    (0 to 1 along the run; null if nothing is taken), in order of position, and
    what places later readings: ``before`` (the source's words ahead of this
    document) and the source's weights.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = stored(sizes.withColumn("draw", F.xxhash64("doc_id")).withColumn("bin", F.pmod("draw", F.lit(bins))), "mix-sizes")

    totals = sizes.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    earlier_bins = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("bin_start", F.coalesce(F.sum("bin_size").over(earlier_bins), F.lit(0)))
    sources = source_targets(schedule(totals.groupBy("source").agg(F.sum("bin_size").alias("source_size"))))
    plan = totals.alias("b").join(sources.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source"))).select("b.*", "source_size", "target", "start_weight", "end_weight")

    same_bin = F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.bin") == F.col("p.bin"))
    rows = sizes.alias("d").join(plan.alias("p"), same_bin).select("d.*", "bin_start", "source_size", "target", "start_weight", "end_weight")
    earlier = Window.partitionBy("source", "bin").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.col("bin_start") + F.coalesce(F.sum("size").over(earlier), F.lit(0)))

    budget = F.round("target").cast("long")
    rest = F.coalesce(budget % F.nullif("source_size", F.lit(0)), F.lit(0))
    epochs = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0))
    last_epoch = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    rows = rows.withColumn("taken", (epochs * F.col("size") + last_epoch).cast("long"))
    return (
        rows.withColumn("first_position", F.when(F.col("taken") > 0, moment(F.col("before") / F.col("target"))))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "first_position", "before", "start_weight", "end_weight")
        .orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
    )


def moment(spent: Column) -> Column:
    """When a source's linear schedule has used up the given part of its target."""
    start, end = F.col("start_weight"), F.col("end_weight")
    return spent * (start + end) / (start + F.sqrt(start * start + (end - start) * (end + start) * spent))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix in training order, repeated ones once per reading.

    A document taken in part is kept whole if at least half of it is taken.  Rows
    that share a ``doc_id``, or have none, are read equally often.  Columns are those
    of ``docs``.
    """
    placed = F.struct("taken", "size", "source_size", "before", "target", "start_weight", "end_weight")
    mix = curriculum_mix(docs, **options).where("taken > 0").groupBy("doc_id").agg(F.max(placed).alias("m")).select("doc_id", "m.*")
    readings = F.round(F.col("taken") / F.col("size")).cast("int")
    spent = (F.col("reading") * F.col("source_size") + F.col("before")) / F.col("target")
    plan = (
        mix.where(readings > 0)
        .select("*", F.explode(F.sequence(F.lit(0), readings - 1)).alias("reading"))
        .select(F.col("doc_id").alias("mixed_doc"), moment(spent).alias("mixed_at"))
    )
    rows = docs.alias("d").join(plan.alias("p"), F.col("d.doc_id").eqNullSafe(F.col("p.mixed_doc")))
    return rows.orderBy("p.mixed_at", "p.mixed_doc").select("d.*")
