"""Landing readers over hand-written CSV files, and the delimited export."""

from __future__ import annotations

import datetime
import os
import uuid

import pytest
from pyspark.sql import functions as F

from leadlake.feeds import APPOINTMENTS
from leadlake.operators.sink import export_delimited, read_delimited_export
from leadlake.session import work_root
from leadlake.sources.landing import files_with_line_breaks, read_landing_cells, read_landing_fields

# Made-up landing files for the tests: a quoted comma, a doubled quote, an
# empty field, a header-only file and a second file with its own header.
FILE_A = (
    "booking_id,lead_id,booked_ts,status,service,revenue\n"
    'B1,L1,2024-01-01T12:00:00Z,done,"cut, colour",100.5\n'
    'B2,L1,2024-01-01T13:00:00Z,cancelled,"say ""hi""",\n'
)
FILE_B = "booking_id,lead_id,booked_ts,status,service,revenue\nB3, L2 ,,booked,cut,abc\n"
FILE_EMPTY = "booking_id,lead_id,booked_ts,status,service,revenue\n"


@pytest.fixture()
def landing(spark):
    root = f"{work_root(spark)}/landing-{uuid.uuid4().hex[:8]}"
    local = root.split(":", 1)[1] if root.startswith("file:") else root
    os.makedirs(f"{local}/appointments")
    for name, text in (("a.csv", FILE_A), ("b.csv", FILE_B), ("empty.csv", FILE_EMPTY)):
        with open(f"{local}/appointments/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    return root


def test_quote_aware_cells_skip_one_header_per_file(spark, landing):
    rows = {r["booking_id"]: r for r in read_landing_cells(spark, landing, APPOINTMENTS).collect()}
    assert set(rows) == {"B1", "B2", "B3"}
    assert rows["B1"]["service"] == "cut, colour" and rows["B1"]["src_file"] == "appointments/a.csv"
    assert rows["B2"]["service"] == 'say "hi"' and rows["B2"]["revenue"] is None
    assert rows["B3"]["lead_id"] == " L2 " and rows["B3"]["booked_ts"] is None


def test_records_with_line_breaks_stay_whole(spark, landing):
    """Only the file that holds them is read as a whole; a long one without them is cut into splits."""
    folder = f"{landing.split(':', 1)[-1]}/appointments"
    with open(f"{folder}/breaks.csv", "w", encoding="utf-8") as fh:
        fh.write(FILE_EMPTY + 'B4,L1,2024-01-01T12:00:00Z,done,"first\n\n""last"", line",1\nB5,L1,2024-01-01T12:00:00Z,done,cut,2\n')
    with open(f"{folder}/long.csv", "w", encoding="utf-8") as fh:
        fh.write(FILE_EMPTY + "".join(f"C{i},L1,2024-01-01T12:00:00Z,done,cut,2\n" for i in range(20_000)))
    assert [f.rsplit("/", 1)[1] for f in files_with_line_breaks(spark, landing, APPOINTMENTS)] == ["breaks.csv"]
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    try:
        cells = read_landing_cells(spark, landing, APPOINTMENTS)
        per_task = cells.groupBy(F.spark_partition_id().alias("task"), "src_file").count().collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = {r["booking_id"]: r for r in cells.filter("booking_id like 'B%'").collect()}
    assert set(rows) == {"B1", "B2", "B3", "B4", "B5"} and cells.count() == 20_005
    assert rows["B4"]["service"] == 'first\n\n"last", line' and rows["B4"]["revenue"] == "1"
    assert sum(r["src_file"] == "appointments/long.csv" for r in per_task) > 5
    assert sum(r["src_file"] == "appointments/breaks.csv" for r in per_task) == 1


def test_strict_file_scan_drops_malformed_rows(spark, landing):
    from leadlake.sources.landing import csv_strict_scan

    rows = {r["booking_id"]: r for r in csv_strict_scan(spark, landing, APPOINTMENTS).collect()}
    assert set(rows) == {"B1", "B2"}
    assert rows["B1"]["revenue"] == 100.5 and rows["B2"]["revenue"] is None
    assert csv_strict_scan(spark, landing, APPOINTMENTS).select("status").count() == 2


def test_comma_split_fields_shift_on_quoted_commas(spark, landing):
    rows = {r["booking_id"]: r for r in read_landing_fields(spark, landing, APPOINTMENTS).collect()}
    assert rows["B1"]["service"] == '"cut' and rows["B1"]["revenue"] == ' colour"'
    assert rows["B2"]["service"] == '"say ""hi"""' and rows["B2"]["revenue"] is None
    assert len(rows) == 3


def test_export_quotes_and_nulls(spark):
    folder = f"{work_root(spark)}/export-{uuid.uuid4().hex[:8]}"
    # Made-up campaign names covering the quoting rules.
    rows = [("plain", 1), ("with, comma", 2), ('say "x"', 3), ("", 4), (None, 5), (" padded ", 6)]
    df = spark.createDataFrame(rows, "campaign string, sk int").orderBy("sk")
    export_delimited(df, folder, order_by=("sk",))
    lines = [r[0] for r in spark.read.text(folder).collect()]
    assert lines == ["plain,1", '"with, comma",2', '"say \\"x\\"",3', '"",4', "\\N,5", " padded ,6"]
    back = read_delimited_export(spark, folder, "campaign string, sk int").orderBy("sk").collect()
    assert [tuple(r) for r in back] == rows
    assert len([f for f in os.listdir(folder.split(":", 1)[-1]) if f.endswith(".txt")]) == 1


def test_every_text_of_an_export_comes_back(spark):
    # Made-up names that look like the format's own signs.
    names = ['x"\\', "\\", '\\"', '"', '""', 'a\\"b\\\\",c', ",", "1,2,3", "\r", "N", None, ""]
    rows = [(datetime.date(2025, 1, 1), name, i * 0.1, i) for i, name in enumerate(names)]
    ddl = "dt date, campaign string, spend double, sk int"
    folder = f"{work_root(spark)}/export-{uuid.uuid4().hex[:8]}"
    export_delimited(spark.createDataFrame(rows, ddl), folder, order_by=("sk",))
    assert [tuple(r) for r in read_delimited_export(spark, folder, ddl).collect()] == rows
