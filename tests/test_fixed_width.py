"""Tests for fixed-width files with mixed record types. All feeds and malformed records are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from drawlake.plans.draw_feed import (
    FEED_LAYOUTS,
    reconcile_feed,
    split_fixed_width_files,
)
from drawlake.sources.fixed_width import (
    FixedField,
    RecordLayout,
    parse_records,
    select_layout_records,
)
from tests.helpers import to_counter, file_name, make_df, write_files

SHOP = RecordLayout(
    "shop", "S", (FixedField("name", 5), FixedField("opened", 10, "date"))
)
SALE = RecordLayout(
    "sale",
    "01",
    (FixedField("tickets", 3, "int", required=True), FixedField("price", 5, "double")),
)


def test_lines_are_parsed_by_layout_or_rejected_with_reason(spark):
    expected_reasons = {
        "Scafé 2020-02-29": None,
        "Skiosk": None,
        "01 12  2.5   ": None,
        "Scafé 2021-02-29": "opened:unparsable",
        "01     2.5": "tickets:null",
        "011.5": "tickets:unparsable",
        "01 12  2.50": "too_long",
        "02 12": "unknown_record_type",
    }
    parsed_df = parse_records(
        make_df(spark, "line_text string", [(line,) for line in expected_reasons]),
        [SHOP, SALE],
    )
    assert dict(parsed_df.select("line_text", "reason").collect()) == expected_reasons
    valid_df = parsed_df.filter("reason IS NULL")
    assert select_layout_records(valid_df, SHOP).collect() == [
        ("café", date(2020, 2, 29)),
        ("kiosk", None),
    ]
    assert select_layout_records(valid_df, SALE).collect() == [(12, 2.5)]


def test_ambiguous_record_type_codes_are_rejected(spark):
    with pytest.raises(ValueError, match="may start with another"):
        parse_records(
            make_df(spark, "line_text string", []),
            [SALE, RecordLayout("other", "0", ())],
        )


def test_feed_is_split_into_tables_idempotently_and_reconciled_with_trailers(
    spark, work, tmp_path
):
    draw_line = "D2024-01-05" + "".join(f"{number:6}" for number in (1, 2, 3, 4, 5, 6))
    files = {
        "whole.dat": [
            f"H{7:20}",
            draw_line,
            "",
            draw_line.replace("01-05", "01-55"),
            f"T{2:15}",
        ],
        "short.dat": [f"H{8:20}", draw_line, f"T{2:15}"],
        "cut.dat": [f"H{9:20}", draw_line],
    }
    tables = {layout: work.table(layout.name) for layout in FEED_LAYOUTS}
    quarantine = work.table("quarantine")
    for _ in range(2):
        split_fixed_width_files(
            spark, write_files(tmp_path, files), tables, quarantine, "feed"
        )

    assert to_counter(quarantine.read(), "line_no", "reason") == {
        (4, "draw_date:unparsable"): 1
    }
    report_df = reconcile_feed(
        *(table.read() for table in tables.values()), quarantine.read()
    )
    assert sorted(
        report_df.select(
            file_name(), "game_id", "draws_loaded", "lines_rejected", "is_complete"
        ).collect()
    ) == [
        ("cut.dat", 9, 1, 0, False),
        ("short.dat", 8, 1, 0, False),
        ("whole.dat", 7, 1, 1, True),
    ]
