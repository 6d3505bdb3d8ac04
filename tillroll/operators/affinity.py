"""Products bought by the same customers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

#: Products in a tile; two tiles are compared in one task.
TILE = 256
#: Words of 64 customers that are laid out at a time.
CHUNK_WORDS = 4096


def _common_buyers(products: np.ndarray, place: np.ndarray, word: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """How many customers each two of the products share; ``place`` says whose word of customers each one is."""
    common = np.zeros((len(products), len(products)), dtype=np.int64)
    order = np.argsort(word, kind="stable")
    place, word, bits = place[order], np.unique(word[order], return_inverse=True)[1], bits[order]
    for first in range(0, word[-1] + 1 if len(word) else 0, CHUNK_WORDS):
        low, high = np.searchsorted(word, [first, first + CHUNK_WORDS])
        sets = np.zeros((len(products), CHUNK_WORDS), dtype=np.uint64)
        sets[place[low:high], word[low:high] - first] = bits[low:high]
        for i, own in enumerate(sets):
            common[i] += np.bitwise_count(own & sets).sum(axis=1, dtype=np.int64)
    return common


def _compare_tiles(k: int):
    """The best ``k`` partners of each product of two tiles in the other one (or in its own, if they are the same)."""
    def compare(group: pa.Table) -> pa.Table:
        tile, other = (group[name][0].as_py() for name in ("low", "high"))
        products, place = np.unique(group["product_id"].to_numpy(), return_inverse=True)
        tiles = np.zeros(len(products), dtype=np.int64)
        tiles[place] = group["tile"].to_numpy()
        common = _common_buyers(products, place, group["word"].to_numpy(), group["bits"].to_numpy().view(np.uint64))
        buyers = np.diag(common)
        rows = []
        for i, own in enumerate(common):
            allowed = np.flatnonzero((own > 0) & (tiles == (other if tiles[i] == tile else tile)) & (products != products[i]))
            # Different fractions of numbers below 2^26 differ as doubles too, so this order is exact.
            likeness = own[allowed] / (buyers[i] + buyers[allowed] - own[allowed])
            best = np.lexsort((products[allowed], -likeness))[:k]
            rows += zip([products[i]] * len(best), products[allowed][best], own[allowed][best], likeness[best])
        columns = list(zip(*rows)) or [()] * 4
        types = [pa.int32(), pa.int32(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)],
                        names=["product_id", "related_product_id", "shared_buyers", "similarity"])
    return compare


def related_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    """For each product the ``k`` others whose buyers overlap most with its own.

    Similarity is the number of common buyers over the number of buyers of either, compared as an
    exact fraction, ties by lower id.  Rows without a product or a customer are left out.

    A product's buyers are sets of bits, 64 customers to a word.  Products are dealt into tiles, and
    every two tiles meet in a task that counts common bits.  So a customer who buys everything is one
    bit of each product, not a pair of every two products, and no task grows with the sales.
    """
    checkpoint_root(purchases.sparkSession)
    words = (purchases.where("product_id is not null and customer_id is not null")
             .groupBy("product_id", F.shiftright("customer_id", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, customer_id & 63)")).alias("bits")).checkpoint())
    tiles = -(-words.select("product_id").distinct().count() // TILE) or 1
    dealt = words.withColumn("tile", F.pmod(F.xxhash64("product_id"), F.lit(tiles)))
    met = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).select(
        "*", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"))
    best = met.groupBy("low", "high").applyInArrow(
        _compare_tiles(k), "product_id int, related_product_id int, shared_buyers long, similarity double")
    order = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "related_product_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("product_id", "rank", "related_product_id", "shared_buyers", "similarity"))
