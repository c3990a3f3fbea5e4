"""Reading raw landed text files into the line-table shape."""

from __future__ import annotations

import os

from millrace.plans import sales
from millrace.sources.feeds import read_landed_files, read_lines


def write(path, data: bytes):
    with open(path, "wb") as fh:
        fh.write(data)


def test_landed_files_keep_lines_exactly(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    write(os.path.join(folder, "a.csv"), b"h1,h2\nx,1\r\n\ny,2\n")
    write(os.path.join(folder, "b.csv"), "z,3\nno final newline".encode())
    write(os.path.join(folder, "empty.csv"), b"")
    rows = read_landed_files(spark, folder, received_at="2024-05-01 00:00:00").collect()
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in rows)
    assert got == [("a.csv", 1, "h1,h2"), ("a.csv", 2, "x,1\r"), ("a.csv", 3, ""), ("a.csv", 4, "y,2"),
                   ("b.csv", 1, "z,3"), ("b.csv", 2, "no final newline")]
    assert {str(r.received_at) for r in rows} == {"2024-05-01 00:00:00"}


def test_landed_sales_file_feeds_the_reports(spark, scratch):
    folder = os.path.join(scratch, "sales")
    os.makedirs(folder)
    write(os.path.join(folder, "batch-1.csv"),
          b"country,order_method,retailer_type,product_line,product_type,product,year,quarter,revenue,quantity,gross_margin\n"
          b"Chile,Web,Shop,Camping,Packs,Sack,2012,Q1 2012,40.5,2,0.1\n")
    feed = read_landed_files(spark, folder)
    assert [(r.country, r.total_revenue) for r in sales.revenue_by_country(feed).collect()] == [("Chile", 40.5)]
    assert read_lines(spark, folder).count() == 2


def test_line_numbers_across_splits(spark, scratch):
    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    lines = [f"line {i:05d}" + ("\r" if i % 7 == 0 else "") for i in range(1, 20001)]
    write(os.path.join(folder, "big.txt"), ("\n".join(lines) + "\n").encode())
    write(os.path.join(folder, "small.txt"), b"one\ntwo")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")  # force many splits of big.txt
    try:
        rows = read_landed_files(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    big = sorted((r.line_no, r.line) for r in rows if r.file_name.endswith("big.txt"))
    assert big == list(enumerate(lines, start=1))
    assert sorted((r.line_no, r.line) for r in rows if r.file_name.endswith("small.txt")) == [(1, "one"), (2, "two")]
