"""The batch enrichment job: usable biographies, a topic hop, join and summary.

Results are published as JSON messages (team flag parsed to a boolean), read
back from the earliest offset and decoded, joined with the biographies whose
height and weight read as numbers, and averaged per sport, medal, sex and the
country the athlete competed for.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession

from zoneflow.functions.flags import parse_flag
from zoneflow.functions.json import encode_row
from zoneflow.operators.enrich import summary_by_result_country, with_timestamp
from zoneflow.operators.quality import filter_usable_bios
from zoneflow.sinks import topic as topic_sink
from zoneflow.sources import topic as topic_source

log = logging.getLogger(__name__)

RESULTS_TOPIC = "athlete_event_results"

# Result fields the summary reads from each message.
SUMMARY_FIELDS = ["athlete_id", "sport", "medal", "country_noc"]


def results_as_messages(results: DataFrame) -> DataFrame:
    """One JSON ``value`` per result row, team flag parsed, null fields left out."""
    typed = results.withColumn("isTeamSport", parse_flag("isTeamSport"))
    return typed.select(encode_row(typed.columns).alias("value"))


def topic_enrichment(read: Callable[[], DataFrame], bio: DataFrame) -> tuple[DataFrame, Observation]:
    """Average height and weight over the results that lie on a topic; the summary and the bio filter counts.

    ``read`` gives the topic's records, from a broker or from files, up to the end that it
    finds; the summary reads them once, so messages that arrive during the run are left out.
    The counts (``rows_in``, ``rows_out``) are filled by the first action over the summary,
    in the same pass that reads the biographies.
    """
    usable, counts = filter_usable_bios(bio)
    decoded = topic_source.decoded_results(read(), keep=[], fields=SUMMARY_FIELDS)
    return with_timestamp(summary_by_result_country(decoded, usable)), counts


def batch_enrichment(
    results: DataFrame, bio: DataFrame, publish: Callable[[DataFrame], object], read: Callable[[], DataFrame]
) -> tuple[DataFrame, Observation]:
    """Publish the results as messages, read the topic back and summarise it; see :func:`topic_enrichment`.

    ``publish`` takes a column ``value`` of JSON texts.
    """
    publish(results_as_messages(results))
    return topic_enrichment(read, bio)


def through_files(spark: SparkSession, path: str) -> dict[str, Callable]:
    """``publish`` and ``read`` for a file-backed topic."""
    return {
        "publish": lambda values: topic_sink.publish_files(values, path, RESULTS_TOPIC),
        "read": lambda: topic_source.read_file_topic(spark, path),
    }


def log_counts(counts: Observation) -> None:
    values = counts.get
    log.info("biographies: %s rows, %s usable", values.get("rows_in"), values.get("rows_out"))
