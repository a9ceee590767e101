"""Test CSV export round trips and strict validation of branch CSV lines."""

import codecs
import csv
from datetime import date, timedelta
from pathlib import Path

import pandas as pd
import pytest

from churnledger.plans import views
from churnledger.sources.csv_files import read_csv
from churnledger.sources.schemas import CORE_SCHEMAS
from churnledger.sources.tables import Tables
from tests.datasets import SMALL_DATASET
from tests.support import collect_sorted_rows, write_tables

# Synthetic strings that exercise CSV edge cases.
EDGE_CASE_TEXTS = [
    "a\rb",
    "a\r\nb",
    "\n",
    " x ",
    "\\",
    '"',
    '""',
    'a\\"b',
    "a,b",
    "#x",
    "\x00",
    "😀",
    "null",
]

HEADER = "upsell_id,customer_id,upsell_type,upsell_date,upsell_monthly_fee"

# Synthetic CSV lines, most of them deliberately malformed.
EXPECTED_STATUS_BY_LINE = {
    '1,2,"a ""b"", \\",2024-02-29,-4.5': "loaded",
    '"007","",,,': "loaded",
    "": "blank",
    "1,2,x,2024-01-01": "bad_shape",
    "1,2,x,2024-01-01,1,": "bad_shape",
    '1,2,a"b,2024-01-01,1': "bad_shape",
    '1,2,"ab,2024-01-01,1': "bad_shape",
    HEADER: "bad_value",
    " 1,2,x,,": "bad_value",
    "9223372036854775808,2,x,,": "bad_value",
    "1,2,x,2025-02-29,": "bad_value",
    '1,2,x,,"12,50"': "bad_value",
    "1,2,x,,1.005": "bad_value",
    ",two,x,,": "bad_value",
    ",2,x,,": "no_id",
}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_csv_with_bom_and_lf_or_crlf_line_endings(spark, tmp_path, line_end):
    lines = [HEADER, "1,2,Cámara,2024-02-29,4.5", "2,,,,", ""]
    (tmp_path / "upsells.csv").write_bytes(line_end.join(lines).encode("utf-8-sig"))
    upsells_df = Tables.from_folder(spark, str(tmp_path)).upsells
    assert collect_sorted_rows(upsells_df) == [
        (1, 2, "Cámara", date(2024, 2, 29), 4.5),
        (2, *[None] * 4),
    ]


def test_read_fails_on_value_type_mismatch(spark, tmp_path):
    (tmp_path / "upsells.csv").write_text(f"{HEADER}\n1,2,x,soon,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Tables.from_folder(spark, str(tmp_path)).upsells.collect()


def test_read_fails_on_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "upsells.csv").write_text("customer_id,upsell_id,a,b,c\n1,2,,,\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path / "upsells.csv"), CORE_SCHEMAS["upsells"]
        ).collect()


def test_views_are_queryable_as_of_today_and_export_without_bom(
    spark, small_book, tmp_path
):
    tickets = [
        (n, 1, date.today() - timedelta(n), "Billing", True, 1.0) for n in (58, 62)
    ]
    input_dir = write_tables(
        tmp_path / "in", **SMALL_DATASET | {"support_tickets": tickets}
    )
    output_dir = str(tmp_path / "out")
    views.create_and_export_views(
        spark, small_book, output_dir=output_dir, as_of=date(2024, 6, 30)
    )
    recent_tickets_sql = (
        "SELECT customer_id, tickets_60d FROM v_churn_drivers WHERE tickets_60d > 0"
    )
    assert collect_sorted_rows(spark.sql(recent_tickets_sql)) == [(4, 2)]

    exports = views.export_views(Tables.from_folder(spark, input_dir), output_dir)
    assert collect_sorted_rows(spark.sql(recent_tickets_sql)) == [(1, 1)]
    for name, df in exports.items():
        assert collect_sorted_rows(df) == collect_sorted_rows(spark.table(name))
    for file in Path(output_dir).glob("*/*.csv"):
        assert not file.read_bytes().startswith(codecs.BOM_UTF8)
