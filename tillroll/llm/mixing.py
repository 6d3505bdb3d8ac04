"""Mixing sources to target weights, in an order that keeps to them from start to end.

Each source lays its documents in shuffled order and serves their words in turn, starting again when
they run out, until it has given exactly its target.  What it serves is cut into blocks of equal
length, the last one to fit, and each block takes one slot of the mix.

Which slots a source gets follows from the van der Corput sequence: numbers with their binary digits
reversed, which spread evenly however early one stops.  The numbers are dealt to the sources by
cumulative weight, a range for each, and a block's number within its source's range says when it
comes.  So every part of the mix holds the sources nearly by weight, and no schedule has to be stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.llm.sizes import broadcast_if_small
from tillroll.session import checkpoint_root

SHUFFLE_BUCKETS = 1 << 12
#: Words in a block.
BLOCK_WORDS = 2048


def _before(rows: DataFrame, group: str, bucket: Column, order: list, value: Column, name: str) -> DataFrame:
    """Adds the total of ``value`` over the earlier rows of a group, ordered by bucket, then ``order``.

    Totals per bucket come first, so that no task has to order a whole group.
    """
    rows = rows.withColumn("m_bucket", bucket).withColumn("m_value", value)
    inside = W.partitionBy(group, "m_bucket").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    earlier = W.partitionBy(group).orderBy("m_bucket").rowsBetween(W.unboundedPreceding, -1)
    totals = (rows.groupBy(group, "m_bucket").agg(F.sum("m_value").alias("m_total"))
              .select(group, "m_bucket", F.coalesce(F.sum("m_total").over(earlier), F.lit(0)).alias("m_earlier")))
    return (rows.withColumn("m_inside", F.coalesce(F.sum("m_value").over(inside), F.lit(0)))
            .join(totals, [group, "m_bucket"])
            .withColumn(name, F.col("m_earlier") + F.col("m_inside"))
            .drop("m_bucket", "m_value", "m_inside", "m_earlier"))


def with_slots(targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """Adds ``first_slot``, where each source's range of slots begins, and ``digits``, the binary digits of a slot."""
    slots = F.ceil(F.round("target") / block)
    by_number = W.orderBy("source_no").rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy().rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    last = F.greatest(F.sum(slots).over(everything) - 1, F.lit(0))
    return targets.select("*", F.coalesce(F.sum(slots).over(by_number), F.lit(0)).alias("first_slot"), F.length(F.bin(last)).alias("digits"))


def slot_place(slot: Column, digits: Column) -> Column:
    """When a slot comes in the mix: its number with the binary digits reversed."""
    return F.conv(F.reverse(F.lpad(F.bin(slot), digits, F.lit("0"))), 2, 10).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """(source, source_no, source_size, target) from rows of (source, size).

    Sources in code point order, null last, take the weights in turn and share the total size by
    weight.  No target exceeds ``max_repeats`` times its source; what is cut off goes to the others
    by weight.  Filling sources in order of limit over weight finds the final shares in one pass.
    """
    everything = W.partitionBy().rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    by_name = W.orderBy(F.asc_nulls_last("source"))
    by_limit = W.orderBy(F.col("limit") / F.col("weight"), "source_no")
    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("source_no", F.row_number().over(by_name))
             .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1))
             .withColumn("limit", F.col("source_size") * max_repeats))
    earlier, later = by_limit.rowsBetween(W.unboundedPreceding, -1), by_limit.rowsBetween(0, W.unboundedFollowing)
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0)))
             / F.sum("weight").over(later))
    table = (table.withColumn("share", share).withColumn("place", F.row_number().over(by_limit))
             .withColumn("fits", F.col("share") * F.col("weight") <= F.col("limit"))
             .withColumn("final", F.min(F.when(F.col("fits"), F.struct("place", "share"))).over(everything)))
    target = F.when(F.col("place") < F.col("final.place"), F.col("limit")).otherwise(F.col("final.share") * F.col("weight"))
    return table.select("source", "source_no", "source_size", target.cast("double").alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """One row per document: id, size, source_size, target, ``taken``, ``copies`` and ``places``.

    ``size`` counts words.  ``taken`` is how many words the mix takes from the document, repeats
    counted, at most ``max_repeats`` times its size.  ``copies`` is how often its first word is
    served: the number of copies for a mix of whole documents.  ``places`` says when each copy comes:
    the mix in ascending order of places holds the sources by weight in every part.  Null and blank texts
    have size 0 and are never taken; a null source is a source of its own.  Rows that repeat an id
    are documents of their own.  The same rows and seed give the same mix in any partitioning.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    targets = with_slots(source_targets(sized, weights, max_repeats)).checkpoint()
    shares = broadcast_if_small(targets)
    key = F.xxhash64("id", F.lit(seed))
    placed = (sized.join(shares, sized["source"].eqNullSafe(shares["source"]))
              .select("id", "size", "source_no", "source_size", "target", "first_slot", "digits", key.alias("key")))
    placed = _before(placed, "source_no", F.pmod("key", F.lit(SHUFFLE_BUCKETS)), ["key", "id", "size"],
                     F.col("size"), "start")
    wanted, whole = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    rounds, rest = F.floor(wanted / whole), wanted % whole
    begun = F.greatest(F.least(F.col("start") + F.col("size"), rest) - F.col("start"), F.lit(0))
    amount = lambda value: F.when(F.col("size") > 0, value).otherwise(0).cast("long")
    copies = amount(rounds + (F.col("start") < rest).cast("long"))
    place = lambda copy: slot_place(F.col("first_slot") + F.floor((F.col("start") + copy * whole) / BLOCK_WORDS), F.col("digits"))
    places = F.when(copies > 0, F.transform(F.sequence(F.lit(0).cast("long"), copies - 1), place)).otherwise(F.array().cast("array<long>"))
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target",
                         amount(rounds * F.col("size") + begun).alias("taken"), copies.alias("copies"), places.alias("places"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, which may be never, in the order of the mix.

    Rows that repeat an id are taken as often as the most taken of them.
    """
    places = (mix_sources(docs, id_col, text_col, source_col, weights, max_repeats, seed).where("copies > 0")
              .groupBy(F.col(id_col).alias("m_id")).agg(F.max_by("places", "copies").alias("m_places")).checkpoint())
    joined = docs.join(broadcast_if_small(places), docs[id_col].eqNullSafe(F.col("m_id")))
    copies = joined.select(*[docs[c].alias(f"m_{n}") for n, c in enumerate(docs.columns)], F.explode("m_places").alias("m_place"))
    return copies.repartitionByRange("m_place").sortWithinPartitions("m_place").toDF(*docs.columns, "m_place").select(
        *[F.col(f"`{c}`") for c in docs.columns])
