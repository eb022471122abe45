"""Batch jobs over a data set folder holding the source tables as Parquet.

Every job takes the session and the folder (``athlete_bio``,
``event_results``, ``result_messages`` and ``landing_files`` below it) and
returns a DataFrame.  Jobs that write zones or topics put them in a new folder
below the session's shared checkpoint folder and return what they wrote, read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.functions.flags import parse_flag
from zoneflow.functions.json import encode_row
from zoneflow.functions.numbers import to_number
from zoneflow.functions.text import clean_columns, clean_text
from zoneflow.operators import enrich, identity, medals, model, participation, quality, reconcile, stats, summaries
from zoneflow.operators.redelivery import drop_redelivered
from zoneflow.plans import enrichment, ingest, medallion
from zoneflow.plans.gold_refresh import GoldRefresh
from zoneflow.session import work_dir
from zoneflow.sinks import zones
from zoneflow.sinks.buckets import summary_table
from zoneflow.sinks.topic import publish_files
from zoneflow.sources import jdbc, landing, tables
from zoneflow.sources import topic as topic_source


# --- quality and parsing -------------------------------------------------


def bio_quality_filter(spark: SparkSession, root: str) -> DataFrame:
    """Biography rows whose height and weight both read as numbers, unchanged.

    The kept rows are written to a zone; the row counts before and after the
    filter are observed in that same pass and logged.
    """
    kept, counts = quality.filter_usable_bios(tables.bios(spark, root))
    path = f"{work_dir(spark, 'usable_bios')}/athlete_bio"
    zones.write_parquet(kept, path)
    enrichment.log_counts(counts)
    return spark.read.parquet(path)


def bio_numeric_cast(spark: SparkSession, root: str) -> DataFrame:
    """Height and weight of every biography row as doubles (null when unreadable)."""
    return tables.bios(spark, root).select(
        "athlete_id", to_number("height").alias("height_cm"), to_number("weight").alias("weight_kg")
    )


def team_flag_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every result with its text team flag parsed into a boolean."""
    return tables.results(spark, root).withColumn("isTeamSport", parse_flag("isTeamSport"))


def clean_text_column(spark: SparkSession, root: str) -> DataFrame:
    """The event name beside its cleaned form."""
    return tables.results(spark, root).select("result_id", "event", clean_text("event").alias("event_clean"))


def clean_all_text_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every text column of the results cleaned in one projection."""
    return clean_columns(tables.results(spark, root))


def dedupe_exact_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedupe_rows(tables.results(spark, root))


def dedupe_after_clean_results(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedupe_after_clean(tables.results(spark, root))


def sample_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Any ``n`` result rows, for a look at the data."""
    return tables.results(spark, root).limit(n)


def bio_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_profile(tables.bios(spark, root))


def bio_conflicting_records(spark: SparkSession, root: str) -> DataFrame:
    return quality.conflicting_records(tables.bios(spark, root))


def orphan_results_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_results(tables.results(spark, root), tables.bios(spark, root))


def orphan_result_matches(spark: SparkSession, root: str) -> DataFrame:
    """Biographies proposed by name and country for results whose athlete id has none."""
    return reconcile.propose_biographies(tables.results(spark, root), tables.bios(spark, root))


def bio_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Athletes that the biography database or the landing files lack or hold differently."""
    return reconcile.compare_sources(tables.bios(spark, root), ingest.current_bios(tables.landing_lines(spark, root)))


def country_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.country_mismatches(tables.results(spark, root), tables.bios(spark, root))


def quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per table and stage, observed while the silver tables are written."""
    out = work_dir(spark, "quality_counts")
    bio, results = tables.bios(spark, root), tables.results(spark, root)
    usable = Observation("usable_bios")
    h, w = to_number("height"), to_number("weight")
    observed_bio = bio.observe(usable, F.count(F.when(h.isNotNull() & w.isNotNull(), 1)).alias("rows"))
    _, b_raw, b_distinct = medallion.bronze_to_silver_table(spark, observed_bio, f"{out}/athlete_bio", "athlete_bio")
    _, r_raw, r_distinct = medallion.bronze_to_silver_table(spark, results, f"{out}/event_results", "event_results")
    rows = [
        ("athlete_bio", "raw", b_raw.get["rows"]),
        ("athlete_bio", "distinct", b_distinct.get["rows"]),
        ("athlete_bio", "usable", usable.get["rows"]),
        ("event_results", "raw", r_raw.get["rows"]),
        ("event_results", "distinct", r_distinct.get["rows"]),
    ]
    return spark.createDataFrame(rows, "table_name string, stage string, n bigint")


# --- joins and summaries -------------------------------------------------


def enrich_expression_join(spark: SparkSession, root: str) -> DataFrame:
    return enrich.join_expression(tables.results(spark, root), tables.bios(spark, root))


def enrich_using_join(spark: SparkSession, root: str) -> DataFrame:
    return enrich.join_using(tables.results(spark, root), tables.bios(spark, root))


def summary_by_result_country(spark: SparkSession, root: str) -> DataFrame:
    return enrich.summary_by_result_country(tables.results(spark, root), tables.bios(spark, root))


def summary_by_bio_country(spark: SparkSession, root: str) -> DataFrame:
    return enrich.summary_by_bio_country(tables.results(spark, root), tables.bios(spark, root))


def summary_finite_only(spark: SparkSession, root: str) -> DataFrame:
    return enrich.summary_by_result_country(tables.results(spark, root), tables.bios(spark, root), finite=True)


def summary_rollup_levels(spark: SparkSession, root: str) -> DataFrame:
    return summaries.summary_rollup_levels(tables.results(spark, root), tables.bios(spark, root))


def team_sport_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.team_sport_summary(tables.results(spark, root), tables.bios(spark, root))


def summary_by_edition(spark: SparkSession, root: str) -> DataFrame:
    return summaries.summary_by_edition(tables.results(spark, root), tables.bios(spark, root))


def top_sports_by_height(spark: SparkSession, root: str) -> DataFrame:
    return summaries.top_sports_by_height(tables.results(spark, root), tables.bios(spark, root))


def _silver_frames(spark: SparkSession, root: str, null_token: str | None = "None", numbers_first: bool = False):
    bio, results = tables.bios(spark, root), tables.results(spark, root)
    if numbers_first:
        bio = bio.withColumn("height", to_number("height")).withColumn("weight", to_number("weight"))
    return (
        quality.dedupe_rows(clean_columns(results, null_token=null_token)),
        quality.dedupe_rows(clean_columns(bio, null_token=null_token)),
    )


def summary_null_preserving(spark: SparkSession, root: str) -> DataFrame:
    """The gold summary with null kept as null by the cleaning."""
    results, bio = _silver_frames(spark, root, null_token=None)
    return enrich.grouped_means(results, bio, ["sport", "medal"], ["sex", "country_noc"])


def summary_numbers_before_clean(spark: SparkSession, root: str) -> DataFrame:
    """The gold summary with height and weight read as numbers before any cleaning."""
    results, bio = _silver_frames(spark, root, numbers_first=True)
    return enrich.grouped_means(results, bio, ["sport", "medal"], ["sex", "country_noc"])


# --- medals and statistics ----------------------------------------------


def athlete_medal_counts(spark: SparkSession, root: str) -> DataFrame:
    return medals.athlete_medal_counts(tables.results(spark, root))


def country_medal_table(spark: SparkSession, root: str) -> DataFrame:
    return medals.country_medal_table(tables.results(spark, root))


def athletes_per_sport_approx(spark: SparkSession, root: str) -> DataFrame:
    return stats.athletes_per_sport(tables.results(spark, root))


def height_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return stats.height_quantiles(tables.results(spark, root), tables.bios(spark, root))


def height_weight_fit(spark: SparkSession, root: str) -> DataFrame:
    return stats.height_weight_fit(tables.bios(spark, root))


def medal_body_difference(spark: SparkSession, root: str) -> DataFrame:
    """Medallists compared with other competitors in height and weight, per sport and sex."""
    return stats.medal_body_difference(tables.results(spark, root), tables.bios(spark, root))


def athlete_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return identity.identity_clusters(tables.bios(spark, root))


def medal_body_model(spark: SparkSession, root: str) -> DataFrame:
    return model.medal_model(tables.results(spark, root), tables.bios(spark, root), work_dir(spark, "medal_model"))


def bmi_by_sport(spark: SparkSession, root: str) -> DataFrame:
    """Mean body-mass index per sport and sex over results with usable biographies."""
    return participation.bmi_by_sport(tables.results(spark, root), tables.bios(spark, root))


def edition_participation(spark: SparkSession, root: str) -> DataFrame:
    """Results, athletes, events and medals per games edition and competing country."""
    return participation.edition_participation(tables.results(spark, root))


def athlete_career_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last edition, editions and results per athlete."""
    return participation.athlete_career_span(tables.results(spark, root))


# --- messages and topics -------------------------------------------------


def results_json_encode(spark: SparkSession, root: str) -> DataFrame:
    results = tables.results(spark, root)
    return results.select(encode_row(results.columns).alias("value"))


def topic_results_readback(spark: SparkSession, root: str) -> DataFrame:
    """Every topic message decoded into a typed event-result row."""
    return topic_source.decoded_results(tables.messages(spark, root), keep=[])


def results_json_decode_permissive(spark: SparkSession, root: str) -> DataFrame:
    return topic_source.decoded_results(tables.messages(spark, root))


def results_json_decode_strict(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject every message with a reason; accepted rows and rejects are written apart."""
    out = work_dir(spark, "decode_strict")
    msgs = tables.messages(spark, root)
    ok, reason = topic_source.message_status(msgs)
    status = msgs.select("topic", "partition", "offset", "value", ok.alias("ok"), reason.alias("reason")).persist()
    try:
        zones.write_parquet(topic_source.decoded_results(status.filter("ok")), f"{out}/decoded")
        zones.write_parquet(status.filter(~F.col("ok")).drop("ok"), f"{out}/quarantine")
        return spark.read.parquet(f"{out}/decoded").select("topic", "partition", "offset").withColumn(
            "ok", F.lit(True)
        ).withColumn("reason", F.lit(None).cast("string")).unionByName(
            spark.read.parquet(f"{out}/quarantine").select(
                "topic", "partition", "offset", F.lit(False).alias("ok"), "reason"
            )
        )
    finally:
        status.unpersist()


def publish_results_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Publish every result as a JSON message; returns the message values read from the topic."""
    path = work_dir(spark, "results_topic")
    publish_files(enrichment.results_as_messages(tables.results(spark, root)), path, enrichment.RESULTS_TOPIC)
    return topic_source.read_file_topic(spark, path).select(F.decode("value", "UTF-8").alias("value"))


def batch_enrichment_summary(spark: SparkSession, root: str) -> DataFrame:
    """The batch job: its summary is written to a table, the bio filter counts logged from that pass."""
    out = work_dir(spark, "batch_enrichment")
    summary, counts = enrichment.batch_enrichment(
        tables.results(spark, root), tables.bios(spark, root), **enrichment.through_files(spark, f"{out}/topic")
    )
    zones.write_parquet(summary, f"{out}/summary")
    enrichment.log_counts(counts)
    return spark.read.parquet(f"{out}/summary")


def batch_summary_to_table(spark: SparkSession, root: str) -> DataFrame:
    """The batch summary upserted twice into the summary table by group key."""
    table = summary_table(spark, work_dir(spark, "summary_table"))
    for _ in range(2):
        summary, _ = enrichment.batch_enrichment(
            tables.results(spark, root), tables.bios(spark, root), **enrichment.through_files(spark, work_dir(spark, "results_topic"))
        )
        table.upsert(summary, schemas.SUMMARY_KEYS)
    return table.read()


def topic_batch_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Average height and weight over the results that already lie on the topic."""
    summary, counts = enrichment.topic_enrichment(lambda: tables.messages(spark, root), tables.bios(spark, root))
    path = f"{work_dir(spark, 'topic_enrichment')}/summary"
    zones.write_parquet(summary, path)
    enrichment.log_counts(counts)
    return spark.read.parquet(path)


def dedupe_redelivered(spark: SparkSession, root: str) -> DataFrame:
    """Redelivered copies dropped over the whole topic at once."""
    return drop_redelivered(tables.messages(spark, root))


# --- database tables -------------------------------------------------------


def _range_read(table: DataFrame, column: str, parts: int = 4) -> DataFrame:
    bounds = table.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = bounds["lo"] or 0, bounds["hi"] or 0
    # Bounds inside the key range, so the open first and last slices are exercised.
    span = max(hi - lo, 1)
    return jdbc.read_in_ranges(table, column, lo + span // 10, hi - span // 10, parts)


def bio_table_parallel_read(spark: SparkSession, root: str) -> DataFrame:
    """The biography table read as parallel athlete-id slices (null ids in the first slice)."""
    return _range_read(tables.bios(spark, root), "athlete_id")


def results_table_parallel_read(spark: SparkSession, root: str) -> DataFrame:
    """The results table read as parallel result-id slices, team flag parsed."""
    return _range_read(tables.results(spark, root), "result_id").withColumn(
        "isTeamSport", parse_flag("isTeamSport")
    )


# --- zones -----------------------------------------------------------------


def bronze_parquet_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    path = f"{work_dir(spark, 'bronze')}/athlete_bio"
    zones.write_parquet(tables.bios(spark, root), path)
    return spark.read.parquet(path)


def csv_quoted_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    path = f"{work_dir(spark, 'csv_zone')}/athlete_bio"
    zones.write_csv(tables.bios(spark, root), path)
    return zones.read_csv(spark, path, schemas.BIO)


def bronze_to_silver_bio(spark: SparkSession, root: str) -> DataFrame:
    silver, _, _ = medallion.bronze_to_silver_table(
        spark, tables.bios(spark, root), f"{work_dir(spark, 'silver')}/athlete_bio", "athlete_bio"
    )
    return silver


def bronze_to_silver_results(spark: SparkSession, root: str) -> DataFrame:
    silver, _, _ = medallion.bronze_to_silver_table(
        spark, tables.results(spark, root), f"{work_dir(spark, 'silver')}/athlete_event_results", "event_results"
    )
    return silver


def _silver_zones(spark: SparkSession, root: str) -> medallion.Zones:
    z = medallion.Zones(work_dir(spark, "zones"))
    sources = {"athlete_bio": (tables.bios, "athlete_bio"), "athlete_event_results": (tables.results, "event_results")}

    def write_silver(entity: str) -> None:
        read, name = sources[entity]
        medallion.bronze_to_silver_table(spark, read(spark, root), z.silver(entity), name)

    medallion.for_each_entity(write_silver)
    return z


def silver_to_gold_summary(spark: SparkSession, root: str) -> DataFrame:
    return medallion.silver_to_gold(spark, _silver_zones(spark, root))


def gold_single_file_export(spark: SparkSession, root: str) -> DataFrame:
    """The gold summary exported as one CSV file, read back from that file."""
    z = _silver_zones(spark, root)
    medallion.silver_to_gold(spark, z)
    export = f"{z.root}/export/athlete_summary"
    summary = zones.read_csv(spark, z.gold(), schemas.SUMMARY)
    single = zones.export_single_csv(summary, export)
    return zones.read_csv(spark, single, schemas.SUMMARY)


def landing_to_bronze_bio(spark: SparkSession, root: str) -> DataFrame:
    z = medallion.Zones(work_dir(spark, "zones"))
    return medallion.landing_to_bronze(spark, tables.landing_lines(spark, root), z, "athlete_bio")


def landing_to_bronze_results(spark: SparkSession, root: str) -> DataFrame:
    z = medallion.Zones(work_dir(spark, "zones"))
    return medallion.landing_to_bronze(spark, tables.landing_lines(spark, root), z, "athlete_event_results")


def medallion_daily_run(spark: SparkSession, root: str) -> DataFrame:
    z = medallion.Zones(work_dir(spark, "zones"))
    return medallion.run_daily(spark, tables.landing_lines(spark, root), z)


def medallion_rerun_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Two daily runs over the same landing files; every zone holds one run's rows."""
    z = medallion.Zones(work_dir(spark, "zones"))
    lines = tables.landing_lines(spark, root)
    medallion.run_daily(spark, lines, z, run="day-1")
    return medallion.run_daily(spark, lines, z, run="day-2")


def landing_record_validation(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "landing_validation")
    return ingest.validate_and_route(
        tables.landing_lines(spark, root), f"{out}/bronze", f"{out}/quarantine", schemas.ENTITIES
    )


def bio_upsert_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """Landing biographies merged into a current table, then the last file merged again."""
    return ingest.merge_uploads(
        spark, tables.landing_lines(spark, root), "athlete_bio", schemas.BIO, ["athlete_id"], work_dir(spark, "bio_current")
    )


def results_upsert_from_landing(spark: SparkSession, root: str) -> DataFrame:
    return ingest.merge_uploads(
        spark,
        tables.landing_lines(spark, root),
        "athlete_event_results",
        schemas.RESULTS_RAW,
        ["result_id", "athlete_id"],
        work_dir(spark, "results_current"),
    )


def landing_incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """All result files offered twice; the second run finds nothing new."""
    lines = tables.landing_lines(spark, root)
    out = work_dir(spark, "incremental")
    for _ in range(2):
        ingest.ingest_new_files(
            spark, lines, "athlete_event_results", schemas.RESULTS_RAW, f"{out}/bronze", f"{out}/manifest"
        )
    return ingest.read_ingested(spark, f"{out}/bronze", f"{out}/manifest")



def bio_history_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each athlete's biography, with the uploads that brought and replaced it.

    The newest upload is taken in by a second run.
    """
    lines, path = tables.landing_lines(spark, root), work_dir(spark, "bio_history")
    own = landing.require_files(lines, ingest.BIO_ENTITY)
    ingest.add_bio_versions(spark, own.filter(F.col("file_name") != ingest.newest_file(own)), path)
    return ingest.add_bio_versions(spark, own, path)


def gold_refresh_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The gold summary of all uploads but the newest, then brought up to date with that one."""
    refresh = GoldRefresh(spark, work_dir(spark, "gold_refresh"), buckets=16)
    lines = tables.landing_lines(spark, root)
    number = landing.upload_number(F.col("file_name"))
    newest = lines.agg(F.max(number)).first()[0]
    refresh.run(lines.filter(number < newest))
    refresh.run(lines)
    return refresh.summary()


def gold_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """The groups of the gold summary that each upload added, removed or gave new averages."""
    refresh = GoldRefresh(spark, work_dir(spark, "gold_changes"), buckets=16)
    refresh.run_by_upload(tables.landing_lines(spark, root))
    return refresh.change_feed()
