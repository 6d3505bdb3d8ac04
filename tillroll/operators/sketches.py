"""Distribution summaries: quantiles, distinct counts, heavy hitters, samples."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ceil_rank(n, q: Fraction):
    """ceil(q * n) in integer arithmetic."""
    return F.floor((n * F.lit(q.numerator) + F.lit(q.denominator - 1)) / F.lit(q.denominator)).cast("bigint")


def exact_quantiles(sales: DataFrame, quantiles: dict, bucket_cents: int = 10_000) -> DataFrame:
    """Exact q-quantiles of amount per product: the amount at 1-based rank ceil(q n).

    The sales are aggregated once into a histogram of (product, amount)
    counts, with map-side partial counting.  A two-level radix select over
    that histogram keeps every window bounded: counts per (product, amount
    bucket) locate the bucket holding each target rank, then the distinct
    amounts of only those buckets are ranked.  No window holds more rows
    than a product has buckets, or one bucket has distinct amounts,
    whatever the product's volume.  The histogram is written as a reliable
    checkpoint, so both levels read it instead of re-reading the sales.
    """
    from tillroll.session import checkpoint_root
    checkpoint_root(sales.sparkSession)
    qs = {name: Fraction(str(q)) for name, q in quantiles.items()}
    cents = (F.col("amount") * F.lit(100)).cast("bigint")
    hist = (sales.where(F.col("product_id").isNotNull() & F.col("amount").isNotNull())
            .groupBy("product_id", cents.alias("cents")).agg(F.count(F.lit(1)).alias("c2"))
            .withColumn("bucket", F.floor(F.col("cents") / bucket_cents))).checkpoint()
    level1 = hist.groupBy("product_id", "bucket").agg(F.sum("c2").alias("c"))
    w1 = Window.partitionBy("product_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    level1 = (level1.withColumn("cum", F.sum("c").over(w1))
              .withColumn("n_amounts", F.sum("c").over(Window.partitionBy("product_id"))))
    target_rows = [F.struct(F.lit(name).alias("q"), _ceil_rank(F.col("n_amounts"), q).alias("pos"))
                   for name, q in qs.items()]
    hits = (level1.select("*", F.explode(F.array(*target_rows)).alias("t"))
            .where((F.col("t.pos") > F.col("cum") - F.col("c")) & (F.col("t.pos") <= F.col("cum")))
            .select("product_id", "bucket", "n_amounts", F.col("t.q").alias("q"),
                    (F.col("t.pos") - (F.col("cum") - F.col("c"))).alias("rank_in_bucket")))
    buckets = hits.select("product_id", "bucket").distinct()
    level2 = hist.join(buckets, ["product_id", "bucket"], "left_semi")
    w2 = Window.partitionBy("product_id", "bucket").orderBy("cents").rowsBetween(Window.unboundedPreceding, 0)
    level2 = level2.withColumn("cum2", F.sum("c2").over(w2))
    found = (hits.join(level2, ["product_id", "bucket"])
             .where((F.col("rank_in_bucket") > F.col("cum2") - F.col("c2"))
                    & (F.col("rank_in_bucket") <= F.col("cum2")))
             .select("product_id", "n_amounts", "q",
                     (F.col("cents").cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)").alias("value")))
    out = found.groupBy("product_id", "n_amounts").pivot("q", list(qs)).agg(F.first("value"))
    return out.select("product_id", F.col("n_amounts").cast("bigint"), *[F.col(n) for n in qs])


def approx_quantiles(sales: DataFrame, quantiles: dict, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per product with rank error at most n / accuracy.

    ``percentile_approx`` is a mergeable sketch: partial sketches are built
    map-side, so a hot product never funnels its raw amounts to one task.
    """
    names = list(quantiles)
    probs = F.array(*[F.lit(float(quantiles[n])) for n in names])
    agg = (sales.where(F.col("product_id").isNotNull() & F.col("amount").isNotNull())
           .groupBy("product_id")
           .agg(F.count("amount").alias("n_amounts"),
                F.percentile_approx("amount", probs, accuracy).alias("_q")))
    return agg.select("product_id", "n_amounts",
                      *[F.col("_q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(names)])


def approx_distinct_per_date(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per sale date."""
    return (sales.groupBy("sale_date")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")))


def heavy_hitters(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Customer ids holding at least ``share`` of all lines with a customer id.

    Counts per id are reduced map-side in the same pass that counts the
    lines; ids are five-digit codes, so the per-id table is bounded and the
    grand total is a window over that small table.
    """
    counts = (sales.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("cnt")))
    total = F.sum("cnt").over(Window.partitionBy())
    return (counts.withColumn("n", total)
            .where(F.col("cnt") >= F.lit(share) * F.col("n"))
            .select("customer_id", F.col("cnt").cast("double").alias("est_count"),
                    (F.col("cnt") / F.col("n")).cast("double").alias("share")))


def seeded_uniform(seed: int, *cols) -> F.Column:
    """A uniform number in [0, 1) fixed by the seed and the given columns only."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))


def sample_rows(df: DataFrame, fraction: float, seed: int, key_cols) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably per key."""
    return df.where(seeded_uniform(seed, *[F.col(c) for c in key_cols]) < F.lit(fraction))
