"""Repeated lines are found by one short hash each, and told apart by their text."""

from pyspark.sql import functions as F

from tillroll.operators import feed_quality


def test_one_hash_a_line_and_exact_texts(spark, monkeypatch):
    calls = []

    def same_hash(*columns):
        calls.append(columns)
        return F.lit(7).cast("bigint")
    monkeypatch.setattr(feed_quality.F, "xxhash64", same_hash)
    # Lines made up for the test; all get the same hash.
    rows = [("a.txt", "one"), ("a.txt", "one\r"), ("b.txt", "one"), ("b.txt", "two"), ("b.txt", " ")]
    lines = spark.createDataFrame(rows, "feed_file string, value string").withColumn("received_at", F.current_timestamp())
    found = [(r.line_text, r.occurrences, r.files) for r in feed_quality.duplicate_lines(lines).collect()]
    assert found == [("one", 3, 2)]
    assert len(calls) == 1
