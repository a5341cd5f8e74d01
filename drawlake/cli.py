"""The command line: its options, and the session in which a command runs."""

from __future__ import annotations

import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from drawlake import commands
from drawlake.deployment import Deployment, MissingSetting
from drawlake.functions.dates import UPLOAD_DATE
from drawlake.operators.routing import RejectedRows
from drawlake.ready_queries import discover_queries
from drawlake.schemas import DRAW_TOPIC, HEADER_LABELS, KEYED_TOPIC, MESSAGE_SCHEMA_FILE
from drawlake.scratch import remove_scratch
from drawlake.session import build_session
from drawlake.sources.folders import s3_settings
from drawlake.streaming.runs import StreamRun


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


_FLAG_KWARGS = {"action": "store_true"}
_KEY_VALUE_KWARGS = {
    "action": "append",
    "default": [],
    "type": _pair,
    "metavar": "NAME=VALUE",
}

_DEPLOYMENT_OPTIONS = {
    "--warehouse": {"help": "folder of the tables"},
    "--topics": {
        "help": "folder of the topics; with --kafka, of the receipts of finished publishes"
    },
    "--kafka": {"help": "bootstrap servers, to keep the topics on Kafka"},
    "--kafka-setting": {
        **_KEY_VALUE_KWARGS,
        "help": "a setting for Kafka's clients, such as client.id or security.protocol",
    },
    "--group-prefix": {
        "default": Deployment.group_prefix,
        "help": "how the names of consumer groups start",
    },
    "--catalog-uri": {"help": "an Iceberg REST catalog, to keep the tables there"},
    "--catalog-name": {
        "default": Deployment.catalog_name,
        "help": "what to call that catalog in SQL",
    },
    "--s3-endpoint": {"help": "a self-hosted S3 service"},
    "--master": {"help": "the Spark master, unless spark-submit names it"},
    "--conf": {**_KEY_VALUE_KWARGS, "help": "a Spark setting"},
}

_OPTIONS = {
    "source": {"help": "a file, or a folder of them"},
    "folder": {"help": "where to write; it must not exist"},
    "statement": {"help": "Spark SQL"},
    "--id": {
        "required": True,
        "help": "names this load: repeating an id adds nothing, a new one adds everything",
    },
    "--topic": {"default": DRAW_TOPIC, "help": "the topic"},
    "--table": {"default": "default.lottery", "help": "the results table"},
    "--quarantine": {
        "default": "default.rejected_lines",
        "help": "the table of rejected lines",
    },
    "--dead-letters": {
        "default": "default.dead_letters",
        "help": "the table of rejected messages",
    },
    "--ledger": {
        "default": "default.loaded_files",
        "help": "the table of loaded files",
    },
    "--prefix": {
        "default": "default.feed",
        "help": "how the names of the feed's tables start",
    },
    "--repaired": {
        "default": "default.repaired_letters",
        "help": "the table of dead letters loaded since",
    },
    "--archive": {"default": "default.message_archive", "help": "the archive table"},
    "--fail-on-reject": {
        **_FLAG_KWARGS,
        "help": "stop at a rejected line or message instead of setting it aside",
    },
    "--whole-files": {
        **_FLAG_KWARGS,
        "help": "publish nothing of a file with a bad line, and report on each file",
    },
    "--rebuild": {
        **_FLAG_KWARGS,
        "help": "if the table's files are gone, create it again and replay the topic",
    },
    "--drop-resends": {
        "action": BooleanOptionalAction,
        "help": "store a resent message once; the default on Kafka",
    },
    "--key": {
        "nargs": "+",
        "default": (),
        "metavar": "COLUMN",
        "help": "key the messages, for example by draw_date",
    },
    "--delimiter": {"default": ",", "help": "the character between fields"},
    "--header-label": {
        "default": HEADER_LABELS[0],
        "help": "the first field of a header line",
    },
    "--date-pattern": {"default": UPLOAD_DATE, "help": "how dates are written"},
    "--checkpoint": {
        "required": True,
        "help": "folder that keeps this stream's progress",
    },
    "--until-caught-up": {
        **_FLAG_KWARGS,
        "help": "stop at the present end of the input",
    },
    "--commit-every": {
        "default": StreamRun.commit_interval,
        "help": "time between commits",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "start at this ISO time, UTC unless it names an offset",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "skip what was produced before it",
    },
    "--schema": {"default": MESSAGE_SCHEMA_FILE, "help": "an Avro schema file"},
    "--csv": {
        **_KEY_VALUE_KWARGS,
        "help": "name the CSV files at a location as a table",
    },
    "--namespace": {
        "default": "*",
        "help": "the namespaces to list, with * as a wildcard",
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    "--output": {"help": "write the whole result to this new Parquet folder instead"},
}

_UPLOAD_OPTIONS = ("--quarantine", "--delimiter", "--header-label", "--date-pattern")
_LOADER_OPTIONS = (
    "--topic",
    "--table",
    "--dead-letters",
    "--fail-on-reject",
    "--drop-resends",
)
_STREAM_OPTIONS = ("--checkpoint", "--until-caught-up", "--commit-every")
_RESULT_OPTIONS = ("--rows", "--output")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="drawlake",
        description="Move lottery results from CSV files through a topic into a table.",
        epilog="@FILE stands for the arguments in a file, one per line.",
        fromfile_prefix_chars="@",
        allow_abbrev=False,
    )
    for name, settings in _DEPLOYMENT_OPTIONS.items():
        parser.add_argument(name, **settings)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *names: str, **parser_settings) -> ArgumentParser:
        own = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            **parser_settings,
        )
        own.set_defaults(command=command)
        for name in names:
            option = own.add_argument(name, **_OPTIONS[name])
            if option.default:
                option.help += " (default: %(default)s)"
        return own

    def one_of(command: ArgumentParser, *names: str) -> None:
        modes = command.add_mutually_exclusive_group()
        for name in names:
            modes.add_argument(name, **_OPTIONS[name])

    publish = add(
        commands.publish,
        "source",
        "--id",
        "--topic",
        *_UPLOAD_OPTIONS,
        "--fail-on-reject",
        *_RESULT_OPTIONS,
    )
    one_of(publish, "--whole-files", "--key")
    one_of(
        add(commands.load, *_LOADER_OPTIONS, *_STREAM_OPTIONS), "--since", "--rebuild"
    )
    add(commands.backfill, "--id", *_LOADER_OPTIONS, "--since")
    add(
        commands.run,
        "source",
        "--id",
        "--checkpoint",
        *_UPLOAD_OPTIONS,
        *_LOADER_OPTIONS,
    )
    add(
        commands.watch,
        "source",
        "--table",
        "--ledger",
        *_UPLOAD_OPTIONS,
        "--fail-on-reject",
        *_STREAM_OPTIONS,
    )
    add(commands.feed, "source", "--id", "--prefix", *_RESULT_OPTIONS)
    upsert = add(
        commands.upsert, "--topic", "--table", "--dead-letters", *_STREAM_OPTIONS
    )
    upsert.set_defaults(topic=KEYED_TOPIC, table="default.keyed_draws")
    add(commands.archive, "--topic", "--archive", *_STREAM_OPTIONS)
    add(commands.restore, "--id", "--archive", *_LOADER_OPTIONS, "--first-day")
    add(commands.repair, "--id", "--table", "--dead-letters", "--repaired")
    add(commands.replay, "--id", "--table", *_UPLOAD_OPTIONS)
    add(commands.deduplicate, "--table")
    add(commands.compact, "--table")
    add(commands.export, "folder", "--table")
    add(commands.drop).add_argument("name", help="the table")
    add(commands.peek, "--topic", "--since", "--schema", *_RESULT_OPTIONS)
    add(commands.audit, "--topic", *_RESULT_OPTIONS)
    add(commands.profile, "--table", *_RESULT_OPTIONS)
    add(commands.check, "--namespace", *_RESULT_OPTIONS)
    add(commands.sql, "statement", "--csv", *_RESULT_OPTIONS)

    queries = discover_queries()
    listing = "\n".join(
        f"  {name}\n      {query.__doc__.splitlines()[0]}"
        for name, query in sorted(queries.items())
    )
    query = add(
        commands.query,
        *_RESULT_OPTIONS,
        epilog=f"queries:\n{listing}",
        formatter_class=RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=sorted(queries), metavar="name", help="one of the queries below"
    )
    query.add_argument("data_dir", help="a folder with one <table>.parquet per extract")
    return parser


def execute(spark: SparkSession, options: Namespace) -> None:
    """Run a parsed command in a session, and show or write its result."""
    site = Deployment(
        spark,
        warehouse=options.warehouse,
        topics=options.topics,
        kafka_servers=options.kafka,
        catalog_uri=options.catalog_uri,
        catalog_name=options.catalog_name,
        s3_endpoint=options.s3_endpoint,
        group_prefix=options.group_prefix,
        kafka_settings=dict(options.kafka_setting),
    )
    result = options.command(site, options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=False)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("drawlake").setLevel(logging.INFO)

    storage = s3_settings(options.s3_endpoint) if options.s3_endpoint else {}
    spark = build_session(options.master, storage | dict(options.conf))
    try:
        execute(spark, options)
    except (MissingSetting, RejectedRows) as error:
        parser.exit(1, f"drawlake: {error}\n")
    finally:
        remove_scratch(spark)
        spark.stop()
