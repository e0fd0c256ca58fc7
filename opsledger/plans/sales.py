"""Sales exports: raw CSV lines from store export files, parsed and reported.

Lines are ``date,product,quantity,unit_price,total_amount``. Lines starting
with lower-case ``date`` are headers and dropped wherever they occur. The rest
are split on every comma (quotes mean nothing, trailing empty fields dropped);
a line with fewer than five fields, an unparsable quantity or an unparsable
total is malformed and set aside with a reason. Money is summed exactly as
``decimal`` and returned as ``double``; quantities are summed as 64-bit
integers, so large sums never wrap.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.functions.lines import field, split_fields
from opsledger.functions.numbers import parse_decimal, parse_int
from opsledger.operators import quarantine
from opsledger.operators.ranking import top_k
from opsledger.operators.running import running_sum, running_value
from opsledger.session import new_run_dir
from opsledger.sources.tables import read_table
from opsledger.sources.text import read_lines, read_lines_with_position

HEADER_PREFIX = "date"
MIN_FIELDS = 5
REASON_SHORT = "short"
REASON_BAD_QUANTITY = "bad_quantity"
REASON_BAD_TOTAL = "bad_total"

_MONEY = (38, 2)
# Twelve decimals: times a quantity of ten digits, a price still fits into 38 digits.
_PRICE = (27, 12)


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop every line starting with lower-case ``date``."""
    return lines.where(~F.col("value").startswith(HEADER_PREFIX))


def _typed(lines: DataFrame) -> DataFrame:
    """Lines with typed fields and a ``reason`` (null when valid); the split
    is computed once and the fields are read from it."""
    position = [c for c in ("line_id", "source_file", "line_no", "value") if c in lines.columns]
    split = lines.select(*position, split_fields(F.col("value")).alias("_parts"))
    parts = F.col("_parts")
    typed = split.select(
        *position,
        F.size(parts).alias("n_fields"),
        field(parts, 0).alias("date"),
        field(parts, 1).alias("product"),
        parse_int(field(parts, 2)).alias("quantity"),
        parse_decimal(field(parts, 3), *_PRICE).alias("unit_price"),
        parse_decimal(field(parts, 4), *_MONEY).alias("total_amount"),
    )
    reason = (
        F.when(F.col("n_fields") < MIN_FIELDS, F.lit(REASON_SHORT))
        .when(F.col("quantity").isNull(), F.lit(REASON_BAD_QUANTITY))
        .when(F.col("total_amount").isNull(), F.lit(REASON_BAD_TOTAL))
    )
    return typed.withColumn("reason", reason)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Header-free lines with typed fields and a ``reason`` (null when valid).

    Input columns: ``value`` and, where they are known, ``line_id, source_file, line_no``.
    """
    return _typed(drop_headers(lines))


VALID_COLUMNS = ("line_id", "source_file", "line_no", "date", "product", "quantity", "unit_price", "total_amount")


def file_quality(lines: DataFrame) -> DataFrame:
    """Per export file: lines, header lines, valid lines and rejects by reason.

    One pass over the lines; a file whose valid share drops or whose rejects
    cluster on one reason points at a broken export rather than bad rows.
    """
    typed = _typed(lines)
    header = F.col("value").startswith(HEADER_PREFIX)
    r = F.when(header, F.lit("header")).otherwise(F.col("reason"))
    return typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(r == "header", 1)).alias("header_lines"),
        F.count(F.when(r.isNull(), 1)).alias("valid_lines"),
        F.count(F.when(r == REASON_SHORT, 1)).alias("short_lines"),
        F.count(F.when(r == REASON_BAD_QUANTITY, 1)).alias("bad_quantity_lines"),
        F.count(F.when(r == REASON_BAD_TOTAL, 1)).alias("bad_total_lines"),
    )


def valid_lines(lines: DataFrame, columns=VALID_COLUMNS) -> DataFrame:
    """Valid lines with the given columns (fewer columns, less work)."""
    return quarantine.accepted(parse_lines(lines), list(columns))


def sales_lines(lines: DataFrame) -> DataFrame:
    """Typed sales table: one row per valid line, keeping its source position."""
    return valid_lines(lines).select(
        "line_id",
        "source_file",
        "line_no",
        "date",
        "product",
        "quantity",
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("total_amount").cast("double").alias("total_amount"),
    )


def sales_line_rejects(lines: DataFrame) -> DataFrame:
    """Malformed lines with ``short``, ``bad_quantity`` or ``bad_total``."""
    return quarantine.rejected(parse_lines(lines), ["line_id", "source_file", "line_no", "value", "reason"])


def _money(c) -> F.Column:
    return F.sum(c)


def revenue_by(lines: DataFrame, *keys: str) -> DataFrame:
    """Exact revenue (decimal) per key; partial sums are combined map-side."""
    return valid_lines(lines, [*keys, "total_amount"]).groupBy(*keys).agg(_money("total_amount").alias("total_sales"))


def sales_by_product(lines: DataFrame) -> DataFrame:
    """Revenue per product text: the sum of ``total_amount`` as given."""
    return revenue_by(lines, "product").select("product", F.col("total_sales").cast("double").alias("total_sales"))


def sales_abc_classes(lines: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Products in classes A, B and C by the share of revenue that better-selling ones hold.

    Products are ordered by revenue, then by name. One is in class A if those before it hold less
    than ``a_percent`` percent of all revenue, else in B if less than ``b_percent``, else in C. Shares are
    compared as decimals. Products without revenue, or with a negative one, are in C and count for nothing.
    """
    revenue = revenue_by(lines, "product")
    positive = revenue.where("total_sales > 0")
    so_far = running_value(
        positive, F.col("total_sales"), "so_far", [F.col("total_sales").desc(), F.col("product").asc()]
    )
    whole = F.col("whole")
    before = (F.col("so_far") - F.col("total_sales")) * 100
    letter = F.when(before < whole * a_percent, "A").when(before < whole * b_percent, "B").otherwise("C")
    classed = so_far.crossJoin(F.broadcast(positive.agg(F.sum("total_sales").alias("whole")))).select(
        "product", "total_sales", (F.col("so_far").cast("double") / whole.cast("double")).alias("cumulative_share"), letter.alias("class")
    )
    rest = revenue.where("total_sales <= 0").select(
        "product", "total_sales", F.lit(None).cast("double").alias("cumulative_share"), F.lit("C").alias("class")
    )
    return classed.unionByName(rest).withColumn("total_sales", F.col("total_sales").cast("double"))


def sales_quantity_by_product(lines: DataFrame) -> DataFrame:
    """Units per product text, summed as 64-bit integers."""
    return (
        valid_lines(lines, ["product", "quantity"])
        .groupBy("product")
        .agg(F.sum(F.col("quantity").cast("long")).alias("total_quantity"))
    )


def sales_by_day(lines: DataFrame) -> DataFrame:
    """Revenue per date text (not validated or reformatted)."""
    return revenue_by(lines, "date").select("date", F.col("total_sales").cast("double").alias("total_sales"))


def sales_by_product_day(lines: DataFrame) -> DataFrame:
    """Revenue and units per (date text, product text)."""
    return (
        valid_lines(lines, ["date", "product", "total_amount", "quantity"])
        .groupBy("date", "product")
        .agg(
            _money("total_amount").cast("double").alias("total_sales"),
            F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        )
    )


def sales_top_products(lines: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` products with the highest revenue; ties by product text."""
    revenue = revenue_by(lines, "product")
    best = top_k(revenue, [F.col("total_sales").desc(), F.col("product").asc()], k, rank_col="rank")
    return best.select("rank", "product", F.col("total_sales").cast("double").alias("total_sales"))


def sales_running_revenue(lines: DataFrame) -> DataFrame:
    """Daily revenue and its running total over date text order."""
    daily = revenue_by(lines, "date")
    with_running = running_sum(daily, "date", "total_sales", "running_sales")
    return with_running.select(
        "date",
        F.col("total_sales").cast("double").alias("total_sales"),
        F.col("running_sales").cast("double").alias("running_sales"),
    ).orderBy("date")


def sales_products_per_day_approx(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct products per date text (HyperLogLog++, mergeable)."""
    return (
        valid_lines(lines, ["date", "product"])
        .groupBy("date")
        .agg(F.approx_count_distinct("product", rsd).alias("products"))
    )


def sales_amount_mismatch(lines: DataFrame) -> DataFrame:
    """Valid lines whose total differs from quantity × unit price (half up, 2 places)."""
    valid = valid_lines(lines, ["line_id", "product", "quantity", "unit_price", "total_amount"]).where(
        F.col("unit_price").isNotNull()
    )
    expected = F.round(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price"), 2)
    return (
        valid.withColumn("expected", expected)
        .where(F.col("total_amount") != F.col("expected"))
        .select(
            "line_id",
            "product",
            "quantity",
            F.col("unit_price").cast("double").alias("unit_price"),
            F.col("total_amount").cast("double").alias("total_amount"),
            F.col("expected").cast("double").alias("expected"),
            (F.col("total_amount") - F.col("expected")).cast("double").alias("difference"),
        )
    )


REPORT_REVENUE_BY_PRODUCT = "revenue_by_product"
REPORT_UNITS_BY_PRODUCT = "units_by_product"
REPORT_REVENUE_BY_DAY = "revenue_by_day"


def sales_report_lines(lines: DataFrame) -> DataFrame:
    """The three sales reports as text lines, from one scan and one shuffle.

    Each valid line is fanned out to its product key and its date key, and a
    single aggregation sums revenue and units per (kind, key). Lines read
    ``%s: $%.2f`` for money and ``%s: %d units`` for quantities.
    """
    keyed = valid_lines(lines, ["date", "product", "total_amount", "quantity"]).select(
        F.explode(
            F.array(
                F.struct(F.lit("product").alias("kind"), F.col("product").alias("key")),
                F.struct(F.lit("day").alias("kind"), F.col("date").alias("key")),
            )
        ).alias("k"),
        "total_amount",
        "quantity",
    )
    sums = keyed.groupBy(F.col("k.kind").alias("kind"), F.col("k.key").alias("key")).agg(
        F.sum("total_amount").alias("revenue"), F.sum(F.col("quantity").cast("long")).alias("units")
    )
    money_line = F.concat(F.col("key"), F.lit(": $"), F.col("revenue").cast("string"))
    units_line = F.concat(F.col("key"), F.lit(": "), F.col("units").cast("string"), F.lit(" units"))
    reports = F.when(
        F.col("kind") == "product",
        F.array(
            F.struct(F.lit(REPORT_REVENUE_BY_PRODUCT).alias("report"), money_line.alias("line")),
            F.struct(F.lit(REPORT_UNITS_BY_PRODUCT).alias("report"), units_line.alias("line")),
        ),
    ).otherwise(F.array(F.struct(F.lit(REPORT_REVENUE_BY_DAY).alias("report"), money_line.alias("line"))))
    return sums.select(F.explode(reports).alias("r"), "key").select("r.report", "key", "r.line")


def write_report_lines(report_lines: DataFrame, output_dir: str) -> None:
    """Write each report as text files under ``output_dir/report=<name>``."""
    report_lines.select("report", "line").write.mode("errorifexists").partitionBy("report").text(output_dir)


def run_sales_report(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """The whole sales job over export files.

    Reads the files as text lines, drops header lines, writes malformed lines
    to ``output_dir/rejects`` and the three reports as text under
    ``output_dir/reports``. Returns the report lines. Only the malformed lines
    need their line numbers; the reports read large files in parts.
    """
    rejects = sales_line_rejects(read_lines_with_position(spark, input_path))
    rejects.write.mode("errorifexists").parquet(posixpath.join(output_dir, "rejects"))
    report = sales_report_lines(read_lines(spark, input_path))
    write_report_lines(report, posixpath.join(output_dir, "reports"))
    return report


def ingest_sales_lines(lines: DataFrame, output_dir: str) -> tuple[str, str]:
    """Write the typed sales table and the rejected lines side by side;
    returns both folders."""
    typed, rejects = posixpath.join(output_dir, "sales"), posixpath.join(output_dir, "rejects")
    sales_lines(lines).write.mode("errorifexists").parquet(typed)
    sales_line_rejects(lines).write.mode("errorifexists").parquet(rejects)
    return typed, rejects


# Jobs over stored tables (``sales_raw`` holds lines as read from export files).


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_raw")


def sales_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_product(_raw(spark, tables_dir))


def sales_quantity_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_quantity_by_product(_raw(spark, tables_dir))


def sales_abc_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_abc_classes(_raw(spark, tables_dir))


def sales_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_day(_raw(spark, tables_dir))


def sales_by_product_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_product_day(_raw(spark, tables_dir))


def sales_top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_top_products(_raw(spark, tables_dir))


def sales_running_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_running_revenue(_raw(spark, tables_dir))


def sales_products_per_day_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_products_per_day_approx(_raw(spark, tables_dir))


def sales_amount_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_amount_mismatch(_raw(spark, tables_dir))


def sales_line_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the stored lines; return the rejects written beside the typed table."""
    _, rejects = ingest_sales_lines(_raw(spark, tables_dir), new_run_dir(spark, "sales_line_rejects"))
    return spark.read.parquet(rejects)


def sales_lines_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the stored lines; return the typed table as written."""
    typed, _ = ingest_sales_lines(_raw(spark, tables_dir), new_run_dir(spark, "sales_lines_ingest"))
    return spark.read.parquet(typed)


def sales_file_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_quality(_raw(spark, tables_dir))


def sales_report_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_report_lines(_raw(spark, tables_dir))
