"""Checks on the delivered sales feed: profiles, defects, repeats and late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.functions.money import WIDE_TOTAL_TYPE
from tillroll.functions.text import is_blank, strip_cr
from tillroll.operators.enrich import BROADCAST_BYTES, bounded_broadcast
from tillroll.session import checkpoint_root
from tillroll.sources.feed import FEED_NAME_RE, business_day, delivery_seq


def file_profile(classified: DataFrame) -> DataFrame:
    """One row per delivered file: line and defect counts, money, date span and delay.

    ``classified`` is the output of ``classify_lines`` keeping feed_file and
    received_at; one aggregation per file computes everything.
    """
    out = classified.groupBy("feed_file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason") == "blank", 1)).alias("blank_lines"),
        F.count(F.when(F.col("status") == "quarantined", 1)).alias("quarantined_lines"),
        F.sum("amount").cast(WIDE_TOTAL_TYPE).alias("total_amount"),
        F.min("sale_date").alias("min_sale_date"),
        F.max("sale_date").alias("max_sale_date"),
    )
    bday = business_day(F.col("feed_file"))
    return out.select(
        "feed_file",
        bday.alias("business_day"),
        delivery_seq(F.col("feed_file")).alias("delivery_seq"),
        "received_at", "lines", "blank_lines", "quarantined_lines", "total_amount",
        "min_sale_date", "max_sale_date",
        F.datediff(utc_date(F.col("received_at")), bday).cast("int").alias("delay_days"),
    )


def error_summary(classified_with_time: DataFrame) -> DataFrame:
    """Malformed lines counted by reason, with file count and time span."""
    bad = classified_with_time.where(F.col("reason").isNotNull())
    return bad.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("feed_file").alias("files"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts delivered on two or more lines of the whole feed (exact text match).

    Few lines repeat and some carry long trailers, so 64-bit hashes are counted first and only
    the texts of repeated hashes are grouped.  Two texts that share a hash are told apart there.
    """
    text = strip_cr(F.col("value"))
    keyed = lines.select(text.alias("line_text"), "feed_file", "received_at").where(~is_blank(F.col("line_text")))
    keyed = keyed.withColumn("hash", F.xxhash64("line_text"))
    repeated = keyed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    checkpoint_root(lines.sparkSession)
    repeated = bounded_broadcast(repeated.checkpoint(), BROADCAST_BYTES)
    return (keyed.join(repeated, "hash", "left_semi").groupBy("line_text").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("feed_file").alias("files"),
        F.min("received_at").alias("first_received_at"))
        .where(F.col("occurrences") >= 2))


def _confirmed_copies(lines: DataFrame) -> DataFrame:
    """Files of one store and business day whose (line_no, value) sets equal another's.

    ``rep_file`` and ``rep_seq`` name the first delivery of each group.  Files are fingerprinted (line count and two independent order-free
    hashes of their lines) and grouped by store, day and fingerprint.  Each
    file of a group is then checked line by line against the group's first
    delivery only, so the exact check reads every candidate line once
    however many copies a file has.

    The per-file fingerprints, the candidate lines and the confirmed files
    are small and reused, so they are written as reliable checkpoints: the
    feed is scanned twice in all, and later lineage stays short.
    """
    checkpoint_root(lines.sparkSession)
    keyed = lines.select(
        "feed_file", "line_no", "value", "received_at",
        F.regexp_extract("feed_file", FEED_NAME_RE, 1).alias("store_code"),
        F.regexp_extract("feed_file", FEED_NAME_RE, 2).alias("bday"),
        delivery_seq(F.col("feed_file")).alias("seq"),
    ).where(F.col("seq").isNotNull())
    h1 = F.xxhash64(F.col("line_no"), F.col("value"))
    h2 = F.hash(F.col("value"), F.col("line_no"))
    files = keyed.groupBy("feed_file", "store_code", "bday", "seq").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(h1.cast("decimal(38,0)")).alias("h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("h2"),
        F.min("received_at").alias("received_at"),
    ).checkpoint()
    group = ["store_code", "bday", "line_count", "h1", "h2"]
    groups = (files.groupBy(*group)
              .agg(F.count(F.lit(1)).alias("copies"), F.min_by("feed_file", "seq").alias("rep_file"),
                   F.min("seq").alias("rep_seq"))
              .where(F.col("copies") >= 2))
    candidates = files.join(groups, group)
    named = bounded_broadcast(candidates.select("feed_file", "rep_file").checkpoint(), BROADCAST_BYTES)
    cand_lines = (keyed.join(named, "feed_file")
                  .select("feed_file", "rep_file", "line_no", "value").checkpoint())
    rep_lines = cand_lines.where(F.col("feed_file") == F.col("rep_file")).select("rep_file", "line_no", "value")
    matched = (cand_lines.join(rep_lines, ["rep_file", "line_no", "value"])
               .groupBy("feed_file").agg(F.count(F.lit(1)).alias("matches")))
    return (candidates.join(matched, "feed_file")
            .where(F.col("matches") == F.col("line_count"))
            .select("feed_file", "rep_file", "rep_seq", "seq", "line_count", "received_at").checkpoint())


def repeated_files(lines: DataFrame) -> DataFrame:
    """Names of files that deliver an earlier file of the same store and business day again whole."""
    return _confirmed_copies(lines).where("seq > rep_seq").select("feed_file")


def resent_files(lines: DataFrame) -> DataFrame:
    """Every pair of equal files of one store and business day, with the delay between them."""
    confirmed = _confirmed_copies(lines)
    a, b = confirmed.alias("a"), confirmed.alias("b")
    pairs = a.join(b, (F.col("a.rep_file") == F.col("b.rep_file")) & (F.col("a.seq") < F.col("b.seq")))
    return pairs.select(
        F.col("a.feed_file").alias("original_file"), F.col("b.feed_file").alias("repeat_file"),
        F.col("a.line_count").cast("bigint").alias("line_count"),
        F.floor((F.unix_micros("b.received_at") - F.unix_micros("a.received_at")) / F.lit(1_000_000))
        .cast("bigint").alias("delay_seconds"),
    )


def late_sales(decoded_with_file: DataFrame) -> DataFrame:
    """Lines whose sale date is before the business day of their file."""
    bday = business_day(F.col("feed_file"))
    return (decoded_with_file.select("feed_file", "line_no", "sale_date", bday.alias("business_day"))
            .where(F.col("sale_date").isNotNull() & (F.col("sale_date") < F.col("business_day")))
            .select("feed_file", "line_no", "sale_date", "business_day",
                    F.datediff("business_day", "sale_date").cast("int").alias("days_late")))


def without_resent(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """Lines of every file except those in ``repeated``.

    A list of file names that is small enough is broadcast, so lines are filtered where they are read.
    """
    return lines.join(bounded_broadcast(repeated, BROADCAST_BYTES), "feed_file", "left_anti")


def store_delivery_delays(profile: DataFrame) -> DataFrame:
    """Per store: files delivered and the distribution of their delivery delay in days.

    Works on the per-file profile (one row per file), so each store's group
    holds one row per delivered file; the exact median and 90th percentile
    interpolate between neighbouring delays.
    """
    store = F.regexp_extract(F.col("feed_file"), FEED_NAME_RE, 1)
    return (profile.withColumn("store_code", F.when(store != "", store))
            .groupBy("store_code").agg(
                F.count(F.lit(1)).alias("files"),
                F.count(F.when(F.col("delay_days") > 1, 1)).alias("late_files"),
                F.avg("delay_days").alias("mean_delay_days"),
                F.percentile("delay_days", 0.5).alias("median_delay_days"),
                F.percentile("delay_days", 0.9).alias("p90_delay_days"),
                F.max("delay_days").alias("max_delay_days")))


SALE_NUMBERS = 100_000


def missing_sale_numbers(lines: DataFrame) -> DataFrame:
    """Runs of sale numbers that a store skipped, within a business day and from one day to the next.

    Stores count sales upwards and go on with 0 after 99999.  Where a day began is not recorded, so
    the longest run of numbers it lacks is taken to lie outside it.  Lines that do not begin with
    five digits and files with another kind of name are left out; repeated lines add nothing.

    A store's day is one row holding its distinct numbers, of which there are at most 100,000, so the
    feed is shuffled once, after its repeats are removed where they are read.
    """
    def wrap(number):
        return F.pmod(number, F.lit(SALE_NUMBERS))

    def gap(before, after, day_before):
        return F.struct((-wrap(after - before - 1)).alias("order"), wrap(before + 1).alias("first_missing"),
                        wrap(after - 1).alias("last_missing"), day_before.alias("day_before"))

    days = (lines.where(F.col("value").rlike("^[0-9]{5}"))
            .select(F.regexp_extract("feed_file", FEED_NAME_RE, 1).alias("store"), business_day(F.col("feed_file")).alias("day"),
                    F.substring("value", 1, 5).cast("int").alias("number"))
            .where("day is not null")
            .groupBy("store", "day").agg(F.sort_array(F.collect_set("number")).alias("numbers")))
    # The number before the least one is the greatest.
    gaps = F.transform("numbers", lambda n, i: gap(F.element_at("numbers", F.when(i == 0, -1).otherwise(i)), n, F.col("day")))
    days = (days.select("store", "day", F.filter(gaps, lambda g: g["order"] < 0).alias("gaps"))
            .withColumn("outside", F.array_min("gaps"))
            .select("store", "day", F.filter("gaps", lambda g: g != F.col("outside")).alias("gaps"),
                    F.coalesce(wrap(F.col("outside.last_missing") + 1), F.lit(0)).alias("first"),
                    F.coalesce(wrap(F.col("outside.first_missing") - 1), F.lit(SALE_NUMBERS - 1)).alias("last")))
    by_day = Window.partitionBy("store").orderBy("day")
    days = days.withColumns({"last_before": F.lag("last").over(by_day), "day_before": F.lag("day").over(by_day)})
    between = F.filter(F.array(gap(F.col("last_before"), F.col("first"), F.col("day_before"))),
                       lambda g: (F.col("last_before") != F.col("first")) & (g["order"] < 0))
    return (days.select("store", F.col("day").alias("day_after"), F.explode(F.concat("gaps", between)).alias("gap"))
            .select("store", "gap.day_before", "day_after", "gap.first_missing", "gap.last_missing",
                    (-F.col("gap.order")).alias("missing_count")))
