from __future__ import annotations

import os

from pyspark.sql import functions as F

from opsledger.plans import sales
from tests.conftest import make_lines

HEADER = "date,product,quantity,unit_price,total_amount"
SAMPLE = [
    HEADER,
    "2024-03-04,Kettle,3,24.51,73.53",
    "2024-03-05,Lamp,4,12.25,49.00",
    "2024-03-05,Rug,2,80.13,160.26",
    "2024-03-05,Kettle,6,24.51,147.06",
    "2024-03-06,Chair,1,45.75,45.75",
    "2024-03-06,Lamp,1,12.25,12.25",
]


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_sample_reports(spark):
    lines = make_lines(spark, SAMPLE)
    assert as_dict(sales.sales_by_product(lines), "product", "total_sales") == {
        "Kettle": 220.59, "Rug": 160.26, "Lamp": 61.25, "Chair": 45.75,
    }
    assert as_dict(sales.sales_quantity_by_product(lines), "product", "total_quantity") == {
        "Kettle": 9, "Lamp": 5, "Rug": 2, "Chair": 1,
    }
    assert as_dict(sales.sales_by_day(lines), "date", "total_sales") == {
        "2024-03-04": 73.53, "2024-03-05": 356.32, "2024-03-06": 58.0,
    }


def test_odd_lines_are_classified(spark):
    # Export lines made up for the test, most of them deliberately malformed.
    lines = make_lines(spark, [
        HEADER,
        "2024-01-01,A,1,1.00,1.00",
        HEADER,                                   # repeated header, dropped
        "Date,Product,Quantity,Unit_Price,Total_Amount",  # other case: malformed
        "",                                       # blank: short
        "2024-01-01,A,2",                         # short
        "2024-01-01,A,2,1.00,",                   # empty total is a trailing empty field: short
        "2024-01-01,A,two,1.00,2.00",             # bad quantity
        "2024-01-01,A,2,1.00,x",                  # bad total
        '2024-01-01,"Cable, USB",1,2.00,2.00',     # quotes mean nothing: bad quantity
        "2024-01-01,A, 3 ,1.00,3.00",             # padded quantity is fine
        "2024-01-01,A,1,1.00,5.00,promo",         # extra field ignored, discounted total used
        ",,,,",                                   # only separators: short
    ])
    reasons = {r["line_no"]: r["reason"] for r in sales.sales_line_rejects(lines).collect()}
    assert reasons == {4: "bad_quantity", 5: "short", 6: "short", 7: "short", 8: "bad_quantity",
                       9: "bad_total", 10: "bad_quantity", 13: "short"}
    totals = sales.sales_by_product(lines).collect()
    assert [(r["product"], r["total_sales"]) for r in totals] == [("A", 9.0)]
    units = sales.sales_quantity_by_product(lines).collect()
    assert units[0]["total_quantity"] == 5


def test_quantities_do_not_wrap_and_negatives_subtract(spark):
    lines = make_lines(spark, [
        "2024-01-01,Big,1500000000,1.00,1.00",
        "2024-01-02,Big,1500000000,1.00,1.00",
        "2024-01-03,Big,-1,1.00,1.00",
    ])
    row = sales.sales_quantity_by_product(lines).collect()[0]
    assert row["total_quantity"] == 2_999_999_999


def test_exact_money_sums(spark):
    lines = make_lines(spark, [f"2024-01-01,P,1,0.10,0.10" for _ in range(10)] + ["2024-01-01,Q,1,0.20,0.20"])
    got = as_dict(sales.sales_by_product(lines), "product", "total_sales")
    assert got == {"P": 1.0, "Q": 0.2}


def test_report_lines_format(spark):
    lines = make_lines(spark, SAMPLE + ["2024-03-07,Lamp,1,0.005,0.01"])
    got = {(r["report"], r["key"]): r["line"] for r in sales.sales_report_lines(lines).collect()}
    assert got[("revenue_by_product", "Kettle")] == "Kettle: $220.59"
    assert got[("units_by_product", "Lamp")] == "Lamp: 6 units"
    assert got[("revenue_by_day", "2024-03-05")] == "2024-03-05: $356.32"
    assert got[("revenue_by_day", "2024-03-07")] == "2024-03-07: $0.01"
    assert len(got) == 4 + 4 + 4


def test_top_products_and_running_revenue(spark):
    lines = make_lines(spark, SAMPLE + ["2024-03-07,Aaa,1,220.59,220.59"])
    top = [(r["rank"], r["product"], r["total_sales"]) for r in sales.sales_top_products(lines).collect()]
    assert top == [(1, "Aaa", 220.59), (2, "Kettle", 220.59)]
    running = [(r["date"], r["running_sales"]) for r in sales.sales_running_revenue(lines).collect()]
    assert running == [("2024-03-04", 73.53), ("2024-03-05", 429.85), ("2024-03-06", 487.85),
                       ("2024-03-07", 708.44)]


def test_amount_mismatch(spark):
    lines = make_lines(spark, [
        "2024-01-01,A,3,0.335,1.01",   # 1.005 rounds half up to 1.01: no mismatch
        "2024-01-01,B,2,10.00,15.00",  # discount
        "2024-01-01,C,2,abc,15.00",    # unit price unparsable: not compared
    ])
    rows = sales.sales_amount_mismatch(lines).collect()
    assert [(r["product"], r["expected"], r["difference"]) for r in rows] == [("B", 20.0, -5.0)]


def test_whole_job_over_text_files(spark, scratch_dir):
    src = os.path.join(scratch_dir, "exports")
    os.makedirs(src)
    with open(os.path.join(src, "store-1.csv"), "w") as f:
        f.write("\n".join(SAMPLE[:4]) + "\n")
    with open(os.path.join(src, "store-2.csv"), "w") as f:
        f.write("\n".join([HEADER] + SAMPLE[4:] + ["bad line"]) + "\n")
    out = os.path.join(scratch_dir, "out")
    report = sales.run_sales_report(spark, src, out)
    assert report.count() == 11
    written = spark.read.text(os.path.join(out, "reports")).where(F.col("report") == "revenue_by_product")
    assert sorted(r["value"] for r in written.collect()) == [
        "Chair: $45.75", "Kettle: $220.59", "Lamp: $61.25", "Rug: $160.26",
    ]
    rejects = spark.read.parquet(os.path.join(out, "rejects")).collect()
    assert [(r["line_no"], r["reason"]) for r in rejects] == [(5, "short")]


def test_ingest_writes_typed_table_and_rejects(spark, scratch_dir):
    lines = make_lines(spark, SAMPLE + ["2024-01-04,Broken,x,1.00,1.00", "2024-01-04,Odd,1,n/a,2.50"])
    sales.ingest_sales_lines(lines, scratch_dir)
    typed = spark.read.parquet(os.path.join(scratch_dir, "sales"))
    assert typed.count() == 7
    odd = typed.where(F.col("product") == "Odd").first()
    assert odd["unit_price"] is None and odd["total_amount"] == 2.5
    rejects = spark.read.parquet(os.path.join(scratch_dir, "rejects")).collect()
    assert [(r["line_no"], r["reason"]) for r in rejects] == [(8, "bad_quantity")]


def test_estimated_products_are_close(spark):
    lines = make_lines(spark, [f"2024-03-04,P{i % 2000},1,1.00,1.00" for i in range(4000)])
    (row,) = sales.sales_products_per_day_approx(lines).collect()
    assert abs(row["products"] - 2000) <= 0.15 * 2000
