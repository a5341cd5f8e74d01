"""Test the CLI against file-backed tables and topics. The malformed input lines are synthetic."""

from __future__ import annotations

import shutil
import subprocess
import sys
import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import drawlake
from drawlake.cli import build_parser, execute
from drawlake.deployment import MissingSetting
from drawlake.schemas import KEYED_TOPIC
from drawlake.sources.datasets import SCHEMAS
from tests.datums import encode_datum
from tests.extracts import HEADER, NOON
from tests.helpers import JVM_OPTIONS, make_arrow_table, add_stream_file, write_files

LINES = [
    HEADER,
    "01/02/2020,1 2 3 4 5 6,2",
    "2020-01-03,1 2 3 4 5 7,2",
    "01/04/2020,1 2 3,2",
]


class CliRunner:
    """Run CLI commands in the test SparkSession. `{ns}` expands to a unique namespace, `{root}` to its directory."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.root = root
        self.namespace = f"site_{uuid.uuid4().hex}"
        write_files(root / "uploads", {"draws.csv": LINES})

    def run(self, command: str, *extra_args: str) -> None:
        arg_templates = [
            *f"--warehouse {{root}}/tables --topics {{root}}/topics {command}".split(),
            *extra_args,
        ]
        argv = [
            template.format(root=self.root, ns=self.namespace)
            for template in arg_templates
        ]
        execute(self.spark, build_parser().parse_args(argv))

    def result(self, command: str, *extra_args: str) -> list[dict]:
        output_path = str(self.root / uuid.uuid4().hex)
        self.run(command, *extra_args, "--output", output_path)
        return pq.read_table(output_path).to_pylist()

    def counts(self) -> dict[str, int]:
        return {
            row["table_name"]: row["row_count"]
            for row in self.result("check --namespace {ns}")
        }


@pytest.fixture
def site(spark, tmp_path) -> CliRunner:
    return CliRunner(spark, tmp_path)


def test_publish_load_replay_and_maintenance_end_to_end(site):
    table_args = "--table {ns}.lottery --dead-letters {ns}.dead"
    site.run("publish {root}/uploads --id first --quarantine {ns}.rejected")
    assert sorted(row["winning_numbers"] for row in site.result("peek")) == [
        [1, 2, 3],
        [1, 2, 3, 4, 5, 6],
    ]
    site.run(f"load {table_args} --checkpoint {{root}}/progress --until-caught-up")
    site.run(f"backfill {table_args} --id again")
    assert site.counts() == {"lottery": 2, "rejected": 1, "dead": 2}

    site.run("replay --id lenient --table {ns}.lottery --quarantine {ns}.rejected")
    for command in ("deduplicate", "compact"):
        site.run(f"{command} --table {{ns}}.lottery")
    site.run("drop {ns}.dead")
    assert site.counts() == {"lottery": 2, "rejected": 0}
    assert site.result("sql", "SELECT sum(copies) AS loaded FROM {ns}.lottery") == [
        {"loaded": 3}
    ]

    site.run("export {root}/export --table {ns}.lottery")
    (csv_path,) = (site.root / "export").iterdir()
    assert csv_path.read_text().splitlines()[1:] == [
        "01/03/2020,01 02 03 04 05 07,2",
        "01/02/2020,01 02 03 04 05 06,2",
    ]


def test_watch_directory_then_archive_and_restore_topic(site):
    stream_args = "--checkpoint {root}/progress --until-caught-up"
    site.run(
        "watch {root}/uploads --table {ns}.lottery --ledger {ns}.ledger --quarantine {ns}.rejected "
        + stream_args
    )
    site.run("publish {root}/uploads --id first --quarantine {ns}.rejected")
    assert sum(row["messages"] for row in site.result("audit")) == 2
    site.run("archive --archive {ns}.archive " + stream_args)
    site.run(
        "restore --id all --archive {ns}.archive --table {ns}.lottery --dead-letters {ns}.dead"
    )
    site.run(
        "repair --id all --repaired {ns}.repaired --table {ns}.lottery --dead-letters {ns}.dead"
    )
    assert site.counts() == {
        "lottery": 2,
        "ledger": 1,
        "rejected": 3,
        "archive": 2,
        "dead": 1,
        "repaired": 0,
    }


def test_upsert_maintains_current_view_of_keyed_topic(site):
    messages = [
        (b"a", encode_datum(line=1)),
        (b"b", encode_datum(line=2)),
        (b"a", encode_datum(line=3)),
        (b"b", None),
    ]
    rows = [
        (KEYED_TOPIC, 0, offset, NOON, None, *message)
        for offset, message in enumerate(messages)
    ]
    add_stream_file(
        f"{site.root}/topics/{KEYED_TOPIC}",
        make_arrow_table(SCHEMAS["topic_messages"], rows),
    )
    site.run(
        "upsert --table {ns}.keyed --dead-letters {ns}.dead --checkpoint {root}/progress --until-caught-up"
    )
    assert site.result(
        "sql", "SELECT source_line_number AS line FROM {ns}.keyed_current"
    ) == [{"line": 3}]


def test_later_keyed_publish_overwrites_earlier_record(site):
    write_files(
        site.root / "later",
        {
            "draws.csv": [
                f"01/02/2020,1 2 3 4 5 6,{multiplier}" for multiplier in (5, 4)
            ]
        },
    )
    for name in ("uploads", "later"):
        site.run(
            f"publish {{root}}/{name} --id {name} --topic {KEYED_TOPIC} --quarantine {{ns}}.bad --key draw_date"
        )
    site.run(
        "upsert --table {ns}.keyed --dead-letters {ns}.dead --checkpoint {root}/progress --until-caught-up"
    )
    current_rows = site.result(
        "sql", "SELECT msg_key, multiplier FROM {ns}.keyed_current"
    )
    assert current_rows == [{"msg_key": b"2020-01-02", "multiplier": 4}]


def test_drop_resends_works_with_since_and_rebuild(site):
    start_time = NOON + timedelta(hours=1)
    messages = [
        (NOON, encode_datum(line=1)),
        (start_time, encode_datum(line=2)),
        (start_time, encode_datum(line=2)),
    ]
    rows = [
        ("draws", 0, offset, timestamp, 7, None, value)
        for offset, (timestamp, value) in enumerate(messages)
    ]
    add_stream_file(
        f"{site.root}/topics/draws", make_arrow_table(SCHEMAS["topic_messages"], rows)
    )

    def load_and_get_line_numbers(*options: str) -> list[int]:
        table_args = "--table {ns}.lottery --dead-letters {ns}.dead"
        checkpoint_args = "--checkpoint {root}/progress"
        site.run(
            f"load --topic draws --drop-resends --until-caught-up {table_args} {checkpoint_args}",
            *options,
        )
        return sorted(
            row["source_line_number"]
            for row in site.result("sql", "SELECT * FROM {ns}.lottery")
        )

    assert load_and_get_line_numbers("--since", start_time.isoformat()) == [2]
    (table_dir,) = (site.root / "tables").glob("*/lottery")
    shutil.rmtree(table_dir)
    assert load_and_get_line_numbers("--rebuild") == [1, 2]


def test_whole_file_publish_reports_status_per_file(site):
    (report,) = site.result("publish {root}/uploads --id first --whole-files")
    assert (report["status"], report["messages"], report["first_bad_line"]) == (
        "failed",
        0,
        3,
    )


def test_whole_file_publish_reports_empty_files_and_special_character_names_once(site):
    write_files(site.root / "uploads" / "late", {"50% of März.csv": LINES[:2]})
    for name in ("empty.csv", "_SUCCESS"):
        (site.root / "uploads" / "late" / name).touch()
    report = site.result("publish {root}/uploads/late --id first --whole-files")
    outcomes = sorted(
        (row["file_id"].endswith("/empty.csv"), row["status"], row["messages"])
        for row in report
    )
    assert outcomes == [(False, "published", 1), (True, "published", 0)]


def test_loads_feed_and_profiles_draws(site):
    write_files(
        site.root / "feed", {"7.dat": ["H7", "D2024-01-05" + "     1" * 6, "T1"]}
    )
    (report,) = site.result("feed {root}/feed --id first --prefix {ns}.feed")
    assert (report["game_id"], report["draws_loaded"], report["is_complete"]) == (
        7,
        1,
        True,
    )
    null_counts = {
        row["column_name"]: row["null_count"]
        for row in site.result("profile --table {ns}.feed_draws")
    }
    assert (null_counts["draw_date"], null_counts["multiplier"]) == (0, 1)


def test_sql_reads_csv_files_and_builtin_queries_read_extracts(site, sample_dir):
    assert site.result(
        "sql --csv raw={root}/uploads", "SELECT count(multiplier) AS given FROM raw"
    ) == [{"given": 3}]
    assert len(site.result("query table_column_profile", sample_dir)) == 9


def test_missing_topics_location_raises_descriptive_error(spark):
    with pytest.raises(MissingSetting, match="topics need a folder"):
        execute(spark, build_parser().parse_args(["peek"]))


def test_new_process_resumes_from_existing_tables_and_checkpoint(site):
    table_args = (
        "--table {ns}.lottery --quarantine {ns}.rejected --dead-letters {ns}.dead"
    )
    command = (
        f"run {{root}}/uploads --checkpoint {{root}}/progress {table_args}".format(
            root=site.root, ns=site.namespace
        )
    )
    site.run(f"{command} --id first")

    options = [
        "--master=local[4]",
        f"--warehouse={site.root}/tables",
        f"--topics={site.root}/topics",
    ]
    settings = [
        f"spark.driver.extraJavaOptions={JVM_OPTIONS}",
        f"spark.sql.warehouse.dir={site.root}/managed",
    ]
    (site.root / "site.args").write_text(
        "\n".join([*options, *(f"--conf={setting}" for setting in settings)])
    )
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "drawlake",
            f"@{site.root}/site.args",
            *command.split(),
            "--id",
            "second",
        ],
        cwd=Path(drawlake.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0 and "Exception" not in result.stderr, result.stderr
    assert "stored_rows=2, quarantined_lines=2, dead_letters=2" in result.stdout
