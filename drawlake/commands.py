"""CLI command handlers. If a handler returns a DataFrame, the CLI shows or writes it."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame

from drawlake.deployment import Deployment
from drawlake.functions.avro_schema import RecordSchema
from drawlake.operators.lines import UploadFormat
from drawlake.operators.messages import decode_messages
from drawlake.plans import maintenance
from drawlake.plans.draw_feed import (
    FEED_LAYOUTS,
    reconcile_feed,
    split_fixed_width_files,
)
from drawlake.plans.end_to_end import load_files_through_topic
from drawlake.plans.export import export_games
from drawlake.plans.incremental import UploadLoader
from drawlake.plans.load_check import list_tables
from drawlake.plans.publish import publish_files, publish_whole_files
from drawlake.plans.quarantine import replay_quarantine
from drawlake.plans.recovery import replay_dead_letters, restore_from_archive
from drawlake.ready_queries import discover_queries
from drawlake.reports.publishing import audit_offsets
from drawlake.reports.tables import profile_columns
from drawlake.sources.csv_files import register_csv_table, read_uploads
from drawlake.sources.file_lines import list_files
from drawlake.sources.tables import Table
from drawlake.streaming.archive import archive_messages
from drawlake.streaming.loader import TopicLoader
from drawlake.streaming.runs import StreamRun
from drawlake.streaming.upserts import get_current_draws_table, upsert_by_key


def publish(site: Deployment, options: Namespace) -> DataFrame | None:
    """Publish the valid lines of CSV files as Avro messages."""
    topic = site.topic(options.topic)
    upload_format = _build_upload_format(options)
    if options.whole_files:
        lines_df = read_uploads(site.spark, options.source, upload_format)
        return publish_whole_files(
            list_files(site.spark, options.source), lines_df, topic, options.id
        )
    quarantine = _rejects(site, options, options.quarantine)
    publish_files(
        site.spark,
        options.source,
        topic,
        options.id,
        quarantine,
        upload_format,
        options.key,
    )
    return None


def load(site: Deployment, options: Namespace) -> None:
    """Stream the topic into the results table."""
    loader = _build_loader(site, options)
    stream_run = _build_stream_run(options)
    query = (
        loader.rebuild(stream_run)
        if options.rebuild
        else loader.start(stream_run, options.since)
    )
    query.awaitTermination()


def backfill(site: Deployment, options: Namespace) -> None:
    """Load the topic into the results table in a single batch, up to the latest offsets."""
    _build_loader(site, options).backfill(options.id, options.since)


def run(site: Deployment, options: Namespace) -> None:
    """Run publish and load in sequence, then print a summary of the results and quarantine tables."""
    quarantine = _rejects(site, options, options.quarantine)
    loader = _build_loader(site, options)
    stream_run = StreamRun(options.checkpoint)
    upload_format = _build_upload_format(options)
    print(
        load_files_through_topic(
            site.spark,
            options.source,
            options.id,
            quarantine,
            loader,
            stream_run,
            upload_format,
        )
    )


def watch(site: Deployment, options: Namespace) -> None:
    """Load each new file in a directory once, bypassing the topic, and record it in the ledger table."""
    quarantine = _rejects(site, options, options.quarantine)
    loader = UploadLoader(
        site.table(options.table),
        quarantine,
        site.table(options.ledger),
        _build_upload_format(options),
    )
    loader.watch_folder(options.source, _build_stream_run(options)).awaitTermination()


def feed(site: Deployment, options: Namespace) -> DataFrame:
    """Split fixed-width feed files into one table per record type, and reconcile each file against its trailer."""
    tables = {
        layout: site.table(f"{options.prefix}_{layout.name}s")
        for layout in FEED_LAYOUTS
    }
    quarantine = site.table(f"{options.prefix}_rejects")
    split_fixed_width_files(site.spark, options.source, tables, quarantine, options.id)
    return reconcile_feed(
        *(table.read() for table in tables.values()), quarantine.read()
    )


def upsert(site: Deployment, options: Namespace) -> None:
    """Upsert records from a keyed topic. The view <table>_current exposes the latest row per key."""
    current_table = get_current_draws_table(site.table(options.table))
    dead_letters = site.table(options.dead_letters)
    upsert_by_key(
        site.topic(options.topic),
        current_table,
        dead_letters,
        _build_stream_run(options),
    ).awaitTermination()


def archive(site: Deployment, options: Namespace) -> None:
    """Copy the topic's raw messages into a table partitioned by topic and day."""
    topic = site.topic(options.topic)
    table = site.table(options.archive)
    archive_messages(topic, table, _build_stream_run(options)).awaitTermination()


def restore(site: Deployment, options: Namespace) -> None:
    """Load a topic's archived messages into the results table in a single batch."""
    restore_from_archive(
        site.table(options.archive),
        _build_loader(site, options),
        options.id,
        options.first_day,
    )


def repair(site: Deployment, options: Namespace) -> None:
    """Load dead letters that are valid once the schema registry prefix is stripped."""
    dead_letters = site.table(options.dead_letters)
    repaired_table = site.table(options.repaired)
    replay_dead_letters(
        dead_letters, repaired_table, site.table(options.table), options.id
    )


def replay(site: Deployment, options: Namespace) -> None:
    """Load quarantined lines that pass lenient date parsing, which allows ISO dates and surrounding spaces."""
    upload_format = replace(_build_upload_format(options), lenient_dates=True)
    replay_quarantine(
        site.table(options.quarantine),
        site.table(options.table),
        options.id,
        upload_format,
    )


def deduplicate(site: Deployment, options: Namespace) -> None:
    """Rewrite a results table to remove duplicates from repeated loads."""
    maintenance.deduplicate(site.table(options.table))


def compact(site: Deployment, options: Namespace) -> None:
    """Compact a results table into a few large files, partitioned by draw year."""
    maintenance.compact_by_year(site.table(options.table))


def export(site: Deployment, options: Namespace) -> None:
    """Export a results table as one CSV file per game."""
    export_games(site.table(options.table).read(), options.folder)


def drop(site: Deployment, options: Namespace) -> None:
    """Drop a table from the catalog without deleting its files."""
    site.table(options.name).drop()


def peek(site: Deployment, options: Namespace) -> DataFrame:
    """Show the topic's messages, decoded with an Avro schema file."""
    messages_df = site.topic(options.topic).read(options.since)
    return decode_messages(messages_df, RecordSchema.from_file(options.schema)).drop(
        "msg_value"
    )


def audit(site: Deployment, options: Namespace) -> DataFrame:
    """Show the size, share of messages and offset gaps of each topic partition."""
    return audit_offsets(site.topic(options.topic).read())


def profile(site: Deployment, options: Namespace) -> DataFrame:
    """Show the null count, distinct count, minimum and maximum of each column in a table."""
    df = site.table(options.table).read()
    return profile_columns(df, df.columns)


def check(site: Deployment, options: Namespace) -> DataFrame:
    """List the tables in each namespace with their row counts."""
    return list_tables(site.catalog, options.namespace)


def sql(site: Deployment, options: Namespace) -> DataFrame:
    """Run a SQL statement against catalog tables and CSV files registered as tables."""
    if site.warehouse is not None:
        site.spark.catalog.setCurrentCatalog(site.catalog.name)
    for name, location in options.csv:
        register_csv_table(site.spark, name, location)
    return site.spark.sql(options.statement)


def query(site: Deployment, options: Namespace) -> DataFrame:
    """Run a predefined query on a directory of extracts."""
    return discover_queries()[options.name](site.spark, options.data_dir)


def _build_upload_format(options: Namespace) -> UploadFormat:
    return UploadFormat(options.delimiter, options.header_label, options.date_pattern)


def _rejects(site: Deployment, options: Namespace, table_name: str) -> Table | None:
    return None if options.fail_on_reject else site.table(table_name)


def _build_loader(site: Deployment, options: Namespace) -> TopicLoader:
    dead_letters = _rejects(site, options, options.dead_letters)
    topic = site.topic(options.topic)
    table = site.table(options.table)
    return TopicLoader(topic, table, dead_letters, drop_resends=options.drop_resends)


def _build_stream_run(options: Namespace) -> StreamRun:
    return StreamRun(options.checkpoint, options.until_caught_up, options.commit_every)
