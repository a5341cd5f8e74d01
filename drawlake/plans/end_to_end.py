"""End-to-end pipeline: publish CSV files to the topic, then load the topic into the table."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from drawlake.operators.lines import STANDARD_FORMAT, UploadFormat
from drawlake.plans.publish import publish_files
from drawlake.sources.tables import Table
from drawlake.streaming.loader import TopicLoader
from drawlake.streaming.runs import StreamRun

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadTotals:
    """Row counts of the results, quarantine and dead-letter tables after a load, including earlier loads."""

    stored_rows: int
    quarantined_lines: int
    dead_letters: int


def load_files_through_topic(
    spark: SparkSession,
    source_path: str,
    publish_id: str,
    quarantine: Table | None,
    loader: TopicLoader,
    run: StreamRun,
    upload: UploadFormat = STANDARD_FORMAT,
) -> LoadTotals:
    """Publish the files at `source_path` to the loader's topic, load all available messages and return row counts.

    Each data line is written exactly once to the results table, `quarantine` or the loader's dead-letter table.
    After a failure at any point, retrying with the same arguments completes the load.
    """
    publish_files(spark, source_path, loader.topic, publish_id, quarantine, upload)
    loader.start(replace(run, bounded=True))
    totals = LoadTotals(
        *(
            table.count() if table else 0
            for table in (loader.table, quarantine, loader.dead_letters)
        )
    )
    log.info("loaded %s into %s: %s", source_path, loader.table.name, totals)
    return totals
