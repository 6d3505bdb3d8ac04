"""One function per report or check, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder of input tables (see :mod:`tillroll.plans.tables`).
Functions that write or keep intermediate results run those steps at once; the rest is lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.fixed_width import SALES_COLUMNS
from tillroll.operators import enrich, feed_quality, register_ops, reports, sketches
from tillroll.plans.tables import InputTables
from tillroll.sources.feed import decode_sales, strict_guard

QUANTILES = {"median_amount": 0.5, "p90_amount": 0.9}


def _t(spark: SparkSession, tables_dir: str) -> InputTables:
    return InputTables(spark, tables_dir)


# ------------------------------------------------------------------ decoding

def sales_decode(spark, tables_dir) -> DataFrame:
    """Typed sale rows from every feed line; malformed fields become NULL."""
    return _t(spark, tables_dir).sales()


def sales_layout_decode(spark, tables_dir) -> DataFrame:
    """Decode with the layout read from the layout table instead of the built-in one."""
    t = _t(spark, tables_dir)
    return decode_sales(t.feed_lines, t.layout)


def sales_decode_quarantine(spark, tables_dir) -> DataFrame:
    """Every line with status, defect reason, raw value and decoded fields.

    Well-formed rows are written to a clean sales table and malformed lines
    (with reason, file and line number) to a quarantine table; the result is
    both tables read back.
    """
    from tillroll.sinks.quarantine import read_split, write_split
    out = _scratch(spark, "classified-sales")
    write_split(_t(spark, tables_dir).classified(), out)
    return read_split(spark, out)


def sales_decode_strict(spark, tables_dir) -> DataFrame:
    """Decode under the fail policy: a malformed line fails the job."""
    return strict_guard(_t(spark, tables_dir).feed_lines)


# ------------------------------------------------------------------ register

def register_csv_scan(spark, tables_dir) -> DataFrame:
    """Register rows of all files, fields bound by position under the three-column schema."""
    return _t(spark, tables_dir).register().select("customer_id", "name", "birth_date")


def register_rejects(spark, tables_dir) -> DataFrame:
    """Register lines that do not fit the three-field schema, with the first reason."""
    return register_ops.rejects(_t(spark, tables_dir).register())


def register_duplicate_ids(spark, tables_dir) -> DataFrame:
    """Customer ids on two or more register rows, which multiply their sales in the summary."""
    return register_ops.duplicate_ids(_t(spark, tables_dir).register())


def register_current(spark, tables_dir) -> DataFrame:
    """One current register row per customer id: the snapshot, with correction files upserted.

    The earliest register date is the snapshot; every later file is a
    correction merged into it in file-date order.
    """
    from tillroll.sources.register import register_file_date
    parsed = _t(spark, tables_dir).register().withColumn("_d", register_file_date(F.col("file_name")))
    first = parsed.agg(F.min("_d")).collect()[0][0]
    is_snapshot = F.col("_d").eqNullSafe(F.lit(first).cast("date"))
    snapshot = parsed.where(is_snapshot).drop("_d")
    corrections = parsed.where(~is_snapshot).drop("_d")
    return register_ops.upsert(register_ops.current(snapshot), corrections)


def register_name_history(spark, tables_dir) -> DataFrame:
    """Validity intervals of each customer's registered (name, birth date) versions."""
    return register_ops.name_history(_t(spark, tables_dir).register())


def register_identity_clusters(spark, tables_dir) -> DataFrame:
    """Customer ids linked transitively by a shared normalized name and birth date."""
    from tillroll.session import checkpoint_root
    checkpoint_root(spark)
    return register_ops.identity_clusters(_t(spark, tables_dir).register())


# ------------------------------------------------------------------ enrichment and daily reports

def sales_enriched(spark, tables_dir) -> DataFrame:
    """Every decoded sale with its registered name(s); unmatched sales labelled."""
    t = _t(spark, tables_dir)
    return enrich.enrich_sales(t.sales(), t.register(), label_unmatched=True)


def sales_enriched_code_labels(spark, tables_dir) -> DataFrame:
    """Enrichment under the narrow labelling rule: only registered NULL names are labelled; unmatched sales keep NULL."""
    t = _t(spark, tables_dir)
    return enrich.enrich_sales(t.sales(), t.register(), label_unmatched=False)


def customer_daily_summary(spark, tables_dir) -> DataFrame:
    """Flagship report: total, count and average ticket per customer, name and sale date."""
    t = _t(spark, tables_dir)
    return reports.customer_daily_summary(t.sales(), t.register())


def customer_daily_summary_code_labels(spark, tables_dir) -> DataFrame:
    """Customer daily summary under the narrow labelling rule (unmatched customers keep a NULL name)."""
    t = _t(spark, tables_dir)
    return reports.customer_daily_summary(t.sales(), t.register(), label_unmatched=False)


def product_daily_balance(spark, tables_dir) -> DataFrame:
    """Total, count and average ticket per product and sale date; no join."""
    return reports.product_daily_balance(_t(spark, tables_dir).sales())


def daily_totals(spark, tables_dir) -> DataFrame:
    """Total, count, average ticket and distinct customers per sale date."""
    return reports.daily_totals(_t(spark, tables_dir).sales())


def customer_month_summary(spark, tables_dir) -> DataFrame:
    """Customer summary per calendar month, metrics from sale rows."""
    t = _t(spark, tables_dir)
    return reports.customer_month_summary(t.sales(), t.register())


def product_month_balance(spark, tables_dir) -> DataFrame:
    """Product balance per calendar month, metrics from sale rows."""
    return reports.product_month_balance(_t(spark, tables_dir).sales())


def customer_lifetime_totals(spark, tables_dir) -> DataFrame:
    """All-time metrics and activity span per customer id, names ignored."""
    return reports.customer_lifetime_totals(_t(spark, tables_dir).sales())


def product_lifetime_totals(spark, tables_dir) -> DataFrame:
    """All-time metrics, selling span and distinct customers per product."""
    return reports.product_lifetime_totals(_t(spark, tables_dir).sales())


def product_cumulative_balance(spark, tables_dir) -> DataFrame:
    """Each product day with running total and count since the first sale."""
    return reports.product_cumulative_balance(product_daily_balance(spark, tables_dir))


def top_customers_per_day(spark, tables_dir) -> DataFrame:
    """The ten customers with the highest total on each sale date."""
    return reports.top_customers_per_day(_t(spark, tables_dir).sales(), 10)


def top_products_per_month(spark, tables_dir) -> DataFrame:
    """The five products with the highest total in each calendar month."""
    return reports.top_products_per_month(_t(spark, tables_dir).sales(), 5)


def _sales_without_resent(t: InputTables) -> DataFrame:
    lines = feed_quality.without_resent(t.feed_lines, feed_quality.repeated_files(t.feed_lines))
    return t.sales(lines=lines)


def product_daily_balance_dedup(spark, tables_dir) -> DataFrame:
    """Product balance with whole resent files left out."""
    return reports.product_daily_balance(_sales_without_resent(_t(spark, tables_dir)))


def customer_daily_summary_dedup(spark, tables_dir) -> DataFrame:
    """Customer summary with whole resent files left out."""
    t = _t(spark, tables_dir)
    return reports.customer_daily_summary(_sales_without_resent(t), t.register())


def customer_daily_summary_current(spark, tables_dir) -> DataFrame:
    """Customer summary naming each id by its one current register row."""
    t = _t(spark, tables_dir)
    return reports.customer_daily_summary(t.sales(), register_ops.current(t.register()))


def customer_daily_summary_asof(spark, tables_dir) -> DataFrame:
    """Customer summary naming each id as registered on the sale date."""
    from tillroll.operators.asof import summary_as_of
    t = _t(spark, tables_dir)
    return summary_as_of(t.sales(), register_ops.name_history(t.register()))


def report_reconciliation(spark, tables_dir) -> DataFrame:
    """Per sale date, the feed total against the totals of both daily reports as written.

    Writes both reports, reads them back and writes the comparison next to them.
    """
    from tillroll.plans.daily_job import reconcile_written, write_reports
    t, out = _t(spark, tables_dir), _scratch(spark, "reports")
    customer, product = f"{out}/customer_summary", f"{out}/product_balance"
    # Every date is read back, so date folders would only add files.
    write_reports(t.sales(), t.register(), customer, product, "parquet", partition_by=None)
    return reconcile_written(spark, t.sales(), customer, product, f"{out}/reconciliation", "parquet")


# ------------------------------------------------------------------ feed checks

def feed_file_profile(spark, tables_dir) -> DataFrame:
    """Per delivered file: lines, defects, money, date span and delivery delay."""
    return feed_quality.file_profile(_t(spark, tables_dir).classified(keep=("feed_file", "received_at")))


def feed_error_summary(spark, tables_dir) -> DataFrame:
    """Malformed lines counted by defect reason, with file count and time span."""
    return feed_quality.error_summary(_t(spark, tables_dir).classified(keep=("feed_file", "received_at")))


def feed_duplicate_lines(spark, tables_dir) -> DataFrame:
    """Line texts delivered on two or more lines of the feed."""
    return feed_quality.duplicate_lines(_t(spark, tables_dir).feed_lines)


def feed_resent_files(spark, tables_dir) -> DataFrame:
    """Files delivered again whole under a later sequence number."""
    return feed_quality.resent_files(_t(spark, tables_dir).feed_lines)


def late_sales(spark, tables_dir) -> DataFrame:
    """Sales dated before the business day of the file that delivered them."""
    return feed_quality.late_sales(_t(spark, tables_dir).sales(keep=("feed_file", "line_no")))


def unregistered_customer_sales(spark, tables_dir) -> DataFrame:
    """Sales per customer id that has no register row at all."""
    t = _t(spark, tables_dir)
    per_id = (t.sales().where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(
                  F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
                  F.count("sale_id").alias("sale_count"),
                  F.count(F.lit(1)).alias("lines"),
                  F.min("sale_date").alias("first_sale_date"),
                  F.max("sale_date").alias("last_sale_date")))
    registered = t.register().where(F.col("customer_id").isNotNull()).select("customer_id")
    return per_id.join(registered, "customer_id", "left_anti")


def registered_without_sales(spark, tables_dir) -> DataFrame:
    """Registered customer ids that never appear in a decoded sale."""
    t = _t(spark, tables_dir)
    reg = (t.register().where(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.count(F.lit(1)).alias("register_rows")))
    # Distinct ids first: a busy customer then is one row, not a tenth of the feed in one task.
    sold = t.sales().where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return reg.join(sold, "customer_id", "left_anti")


# ------------------------------------------------------------------ sketches

def product_amount_quantiles(spark, tables_dir) -> DataFrame:
    """Exact median and 90th percentile of sale amounts per product."""
    return sketches.exact_quantiles(_t(spark, tables_dir).sales(), QUANTILES)


def product_amount_quantiles_approx(spark, tables_dir) -> DataFrame:
    """Approximate median and 90th percentile per product (rank error under 1%)."""
    return sketches.approx_quantiles(_t(spark, tables_dir).sales(), QUANTILES)


def daily_distinct_customers_approx(spark, tables_dir) -> DataFrame:
    """HyperLogLog estimate of distinct customers per sale date."""
    return sketches.approx_distinct_per_date(_t(spark, tables_dir).sales())


def customer_heavy_hitters_approx(spark, tables_dir) -> DataFrame:
    """Customer ids holding at least 1% of all sales lines, with their counts."""
    return sketches.heavy_hitters(_t(spark, tables_dir).sales(), 0.01)


def sales_sample_by_date(spark, tables_dir) -> DataFrame:
    """A repeatable 1% sample of dated sales, decided per (feed_file, line_no)."""
    sales = _t(spark, tables_dir).sales(keep=("feed_file", "line_no")).where(F.col("sale_date").isNotNull())
    return sketches.sample_rows(sales, 0.01, 42, ["feed_file", "line_no"]).select(
        "feed_file", "line_no", *SALES_COLUMNS)


# ------------------------------------------------------------------ written reports

def _scratch(spark, name):
    from tillroll.session import scratch_path
    return scratch_path(spark, name)


def customer_summary_csv_write(spark, tables_dir) -> DataFrame:
    """Write the customer summary as headered CSV by sale date and read it back."""
    from tillroll.plans.daily_job import CUSTOMER_COLUMNS, CUSTOMER_SUMMARY_SCHEMA
    from tillroll.sinks.reports import read_table, write_table
    out = _scratch(spark, "customer-summary-csv")
    summary = customer_daily_summary(spark, tables_dir)
    write_table(summary, out, "csv", "sale_date")
    return read_table(spark, out, CUSTOMER_SUMMARY_SCHEMA, "csv").select(*CUSTOMER_COLUMNS)


def product_balance_parquet_write(spark, tables_dir) -> DataFrame:
    """Write the product balance as Parquet by sale date and read it back."""
    from tillroll.plans.daily_job import PRODUCT_BALANCE_SCHEMA, PRODUCT_COLUMNS
    from tillroll.sinks.reports import read_table, write_table
    out = _scratch(spark, "product-balance-parquet")
    balance = product_daily_balance(spark, tables_dir)
    write_table(balance, out, "parquet", "sale_date")
    return read_table(spark, out, PRODUCT_BALANCE_SCHEMA, "parquet").select(*PRODUCT_COLUMNS)


def _first_delivery_january(spark, tables_dir) -> DataFrame:
    """Customer summary from first deliveries only, for sale dates in January 2024."""
    from tillroll.sources.feed import delivery_seq
    t = _t(spark, tables_dir)
    lines = t.feed_lines.where(delivery_seq(F.col("feed_file")) == 1)
    summary = reports.customer_daily_summary(t.sales(lines=lines), t.register())
    return summary.where(F.col("sale_date").between(F.lit("2024-01-01").cast("date"),
                                                    F.lit("2024-01-31").cast("date")))


def _overwrite_scenario(spark, tables_dir, mode: str) -> DataFrame:
    from tillroll.plans.daily_job import CUSTOMER_COLUMNS, CUSTOMER_SUMMARY_SCHEMA
    from tillroll.sinks.reports import read_table, write_table
    out = _scratch(spark, f"customer-summary-{mode}")
    write_table(customer_daily_summary(spark, tables_dir), out, "parquet", "sale_date")
    write_table(_first_delivery_january(spark, tables_dir), out, "parquet", "sale_date", overwrite=mode)
    return read_table(spark, out, CUSTOMER_SUMMARY_SCHEMA, "parquet").select(*CUSTOMER_COLUMNS)


def summary_partition_overwrite(spark, tables_dir) -> DataFrame:
    """Replace only January 2024's date folders of a written customer summary."""
    return _overwrite_scenario(spark, tables_dir, "partitions")


def summary_full_overwrite(spark, tables_dir) -> DataFrame:
    """Replace a written customer summary completely with a January 2024 recomputation."""
    return _overwrite_scenario(spark, tables_dir, "all")


def summary_date_range_read(spark, tables_dir) -> DataFrame:
    """Read one month of a written customer summary, pruning other date folders."""
    from tillroll.plans.daily_job import CUSTOMER_COLUMNS, CUSTOMER_SUMMARY_SCHEMA
    from tillroll.sinks.reports import read_date_range, write_table
    out = _scratch(spark, "customer-summary-range")
    write_table(customer_daily_summary(spark, tables_dir), out, "parquet", "sale_date")
    return read_date_range(spark, out, CUSTOMER_SUMMARY_SCHEMA, "2024-01-01", "2024-01-31").select(
        *CUSTOMER_COLUMNS)


def sales_fixed_width_encode(spark, tables_dir) -> DataFrame:
    """Encode decoded sales back into 31-character lines, write them as text, read them back."""
    from tillroll.sinks.fixed_width import write_fixed_width
    out = _scratch(spark, "sales-fixed-width")
    write_fixed_width(_t(spark, tables_dir).sales(), out)
    return spark.read.text(out)


def sales_typed_landing(spark, tables_dir) -> DataFrame:
    """Decode every line once into a typed Parquet table partitioned by sale date."""
    from tillroll.plans.landing import LANDED_COLUMNS, typed_sales
    out = _scratch(spark, "typed-sales")
    typed = typed_sales(_t(spark, tables_dir).feed_lines)
    # rebalance: adaptive execution splits a heavy date into several files and merges light ones
    typed.hint("rebalance", "sale_date").write.mode("overwrite").partitionBy("sale_date").parquet(out)
    return spark.read.schema(typed.schema).parquet(out).select(*LANDED_COLUMNS)


# ------------------------------------------------------------------ analytics

FORECAST_CUTOFF = "2024-12-04T00:00:00Z"


def product_daily_forecast(spark, tables_dir) -> DataFrame:
    """Daily totals for the 20 leading products over 2024-12-04..31, trained on files received before."""
    from tillroll.operators.forecast import leading_products, same_weekday_forecast
    t = _t(spark, tables_dir)
    training_lines = t.feed_lines.where(F.col("received_at") < F.lit(FORECAST_CUTOFF).cast("timestamp"))
    training = t.sales(lines=training_lines)
    daily = (training.where(F.col("product_id").isNotNull() & F.col("sale_date").isNotNull())
             .groupBy("product_id", "sale_date").agg(F.sum("amount").alias("total")))
    return same_weekday_forecast(daily, leading_products(training, 20), "2024-12-04", "2024-12-31",
                                 "2024-12-04").select("product_id", "sale_date", "predicted_total")


def customer_segments(spark, tables_dir) -> DataFrame:
    """Spending segments per customer, named from the current register."""
    from tillroll.operators.segments import customer_features, segment_customers
    t = _t(spark, tables_dir)
    seg = segment_customers(customer_features(t.sales()))
    names = register_ops.current(t.register()).select("customer_id", "name")
    return seg.join(names, "customer_id", "left").select(
        "customer_id", "name", "active_days", "sale_count", "total_amount", "avg_ticket", "segment", "segment_name")


def sales_amount_anomalies(spark, tables_dir) -> DataFrame:
    """Sales whose amount is far outside their product's usual range for that weekday."""
    from tillroll.operators.anomalies import amount_anomalies
    return amount_anomalies(_t(spark, tables_dir).sales(keep=("feed_file", "line_no")))


def store_daily_totals(spark, tables_dir) -> DataFrame:
    """Totals, counts, lines and files per store code and sale date."""
    return reports.store_daily_totals(_t(spark, tables_dir).sales(keep=("feed_file",)))


def product_weekday_profile(spark, tables_dir) -> DataFrame:
    """Typical daily revenue of each product on each weekday."""
    return reports.product_weekday_profile(_t(spark, tables_dir).sales())


def customer_first_purchase_cohorts(spark, tables_dir) -> DataFrame:
    """Customers by month of first purchase, with their count, spend and lines in each later month."""
    return reports.customer_first_purchase_cohorts(_t(spark, tables_dir).sales())


def store_delivery_delays(spark, tables_dir) -> DataFrame:
    """Per store: files, files more than a day late, and mean, median, 90th percentile and worst delay."""
    profile = feed_quality.file_profile(_t(spark, tables_dir).classified(keep=("feed_file", "received_at")))
    return feed_quality.store_delivery_delays(profile.select("feed_file", "delay_days"))


def sale_number_gaps(spark, tables_dir) -> DataFrame:
    """Sale numbers missing from each store's deliveries, to trace lost or suppressed sales."""
    return feed_quality.missing_sale_numbers(_t(spark, tables_dir).feed_lines)


def sales_month_close(spark, tables_dir) -> DataFrame:
    """Product sales by the month they are posted to: late sales go to the month still open when they came.

    Months are closed half a year at a time, from the files received by then, into a ledger that is
    only added to; the result is the ledger.
    """
    from tillroll.plans.ledger import close_months, read_ledger
    path, sales = _scratch(spark, "month-ledger"), _t(spark, tables_dir).sales(keep=("received_at",))
    for moment in ("2023-07-02T00:00:00Z", "2024-01-02T00:00:00Z", "2024-07-02T00:00:00Z"):
        close_months(sales.where(F.col("received_at") < F.lit(moment).cast("timestamp")), path, moment)
    close_months(sales, path)
    return read_ledger(spark, path)


def sales_day_completeness(spark, tables_dir) -> DataFrame:
    """When each business day was complete, and its sales total at that moment and in the end."""
    return reports.day_completeness(_t(spark, tables_dir).sales(keep=("feed_file", "received_at")))


def related_products(spark, tables_dir) -> DataFrame:
    """The ten products whose buyers overlap most with each product's own."""
    from tillroll.operators.affinity import related_products as related
    return related(_t(spark, tables_dir).classified().where("status = 'ok'"))


def report_change_delivery(spark, tables_dir) -> DataFrame:
    """Rows of both daily reports that are new, changed or gone, in three deliveries over growing input.

    The first two take what had come by the start and the middle of 2024, the last takes everything.
    """
    from tillroll.plans.deliveries import both_reports, deliver_changes, read_deliveries
    from tillroll.sources.register import register_file_date
    t, path = _t(spark, tables_dir), _scratch(spark, "report-changes")
    sales, register = t.sales(keep=("received_at",)), t.register()
    for delivery, day in enumerate(("2024-01-01", "2024-07-01", None), 1):
        if day is None:
            own_sales, own_register = sales, register
        else:
            own_sales = sales.where(F.col("received_at") < F.lit(f"{day}T00:00:00Z").cast("timestamp"))
            own_register = register.where(register_file_date(F.col("file_name")) < F.lit(day).cast("date"))
        deliver_changes(both_reports(reports.customer_daily_summary(own_sales, own_register),
                                     reports.product_daily_balance(own_sales)), path, delivery)
    return read_deliveries(spark, path)
