"""Seeded synthetic customers and sales for trying the jobs without real data.

Every value is drawn from a hash of (seed, field, row id), never from a
random generator's stream, so a table is identical whatever its partition
count and can be generated by any number of executors in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Name parts for generated customers (invented, in the style of the register).
FIRST_NAMES = ["Ana", "Bruno", "Carla", "Diego", "Elisa", "Fabio", "Gabriela", "Hugo", "Iris", "Joao",
               "Karina", "Lucas", "Marina", "Nuno", "Olivia", "Paulo", "Quiteria", "Rafael", "Sofia", "Tiago",
               "Ursula", "Vitor", "Wanda", "Xavier", "Yara", "Zeca", "Beatriz", "Caio", "Debora", "Emilio"]
LAST_NAMES = ["Almeida", "Barbosa", "Cardoso", "Duarte", "Esteves", "Ferreira", "Gomes", "Henriques",
              "Isidoro", "Jardim", "Lopes", "Machado", "Nogueira", "Oliveira", "Pereira", "Queiroz", "Ribeiro",
              "Santos", "Teixeira", "Uchoa", "Vieira", "Xavier", "Zanetti", "Amaral", "Brito", "Costa",
              "Dias", "Faria"]


def draw(seed: int, field: str, row_id: Column, modulus: int) -> Column:
    """A uniform integer in [0, modulus) fixed by (seed, field, row id)."""
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), row_id.cast("string"))), 1, 8),
               16, 10).cast("bigint")
    return F.pmod(h, F.lit(modulus))


def generate_customers(spark: SparkSession, n: int = 300, seed: int = 42,
                       born_from: str = "1960-01-01", born_to: str = "2005-12-31") -> DataFrame:
    """Customers 1..n with a two-part name and a birth date in the given range."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "rid")
    span = F.datediff(F.lit(born_to).cast("date"), F.lit(born_from).cast("date")) + 1
    first = F.array(*[F.lit(x) for x in FIRST_NAMES])
    last = F.array(*[F.lit(x) for x in LAST_NAMES])
    return ids.select(
        F.col("rid").cast("int").alias("customer_id"),
        F.concat_ws(" ", F.element_at(first, (draw(seed, "first", F.col("rid"), len(FIRST_NAMES)) + 1).cast("int")),
                    F.element_at(last, (draw(seed, "last", F.col("rid"), len(LAST_NAMES)) + 1).cast("int"))).alias("name"),
        F.date_add(F.lit(born_from).cast("date"),
                   F.pmod(draw(seed, "born", F.col("rid"), 1 << 30), span).cast("int")).cast("string").alias("birth_date"),
    )


def generate_sales(spark: SparkSession, n: int = 10_000, n_customers: int = 300, first_product: int = 10001,
                   n_products: int = 10, seed: int = 42, year: int = 2023,
                   min_cents: int = 500, max_cents: int = 150_000) -> DataFrame:
    """Sales with ids wrapping at 100,000, uniform customers, products, amounts and dates.

    Amounts are drawn as whole cents, so every value encodes exactly.
    """
    ids = spark.range(1, n + 1).withColumnRenamed("id", "rid")
    days = F.datediff(F.lit(f"{year}-12-31").cast("date"), F.lit(f"{year}-01-01").cast("date")) + 1
    cents = draw(seed, "amount", F.col("rid"), max_cents - min_cents + 1) + F.lit(min_cents)
    return ids.select(
        F.pmod(F.col("rid"), F.lit(100_000)).cast("int").alias("sale_id"),
        (draw(seed, "customer", F.col("rid"), n_customers) + 1).cast("int").alias("customer_id"),
        (draw(seed, "product", F.col("rid"), n_products) + first_product).cast("int").alias("product_id"),
        (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)").alias("amount"),
        F.date_add(F.lit(f"{year}-01-01").cast("date"), F.pmod(draw(seed, "date", F.col("rid"), 1 << 30), days)
                   .cast("int")).alias("sale_date"),
    )
