"""The enrichment summary when biographies arrive as a stream too.

Results wait for the biography of their athlete, and a corrected biography moves all of its
athlete's results to their new groups and measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.functions.numbers import to_number
from zoneflow.operators.changes import signed_changes
from zoneflow.operators.enrich import COUNTED, KEY, MEASURES, averages
from zoneflow.operators.history import ORDER
from zoneflow.sinks.buckets import BucketTable, hashed, latest
from zoneflow.sources import landing
from zoneflow.sources.topic import decoded_results

COUNTS = [KEY, "sport", "medal"]


def both_streams(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Messages and landing lines as one stream, so that one checkpoint covers both."""
    kinds = {f.name: f.dataType for f in schemas.LANDING_LINE.fields}
    none = [F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()]
    return messages.select(F.lit(True).alias("is_message"), "value", *none).unionByName(
        lines.select(F.lit(False).alias("is_message"), F.lit(None).cast("binary").alias("value"), *kinds)
    )


def _biographies(lines: DataFrame) -> DataFrame:
    """The last record of each athlete, measures as numbers."""
    own = landing.parsed_records(lines.filter(F.col("file_name").startswith(landing.entity_prefix("athlete_bio"))))
    typed = own.select(*landing.typed_columns(schemas.BIO), landing.upload_number(F.col("file_name")).alias("upload_no"), "line_no")
    rows = typed.filter(F.col(KEY).isNotNull()).select(KEY, "sex", "country_noc", *[to_number(m).alias(m) for m in MEASURES], *ORDER)
    return latest(rows, [KEY], ORDER)


class LateBiographies:
    """Tables below ``path``: results per athlete, biographies, and pairs per group and measures.

    From

        change of (results x biographies) = new results x new biographies + old results x changed biographies

    follow signed numbers of pairs.  They are added to the groups before the other two tables
    take the batch in, so a batch that is repeated after a failure finds either the old
    tables or groups that have it already.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.results = BucketTable(spark, f"{path}/results", hashed([KEY], buckets))
        self.bios = BucketTable(spark, f"{path}/bios", hashed([KEY], buckets))
        self.groups = BucketTable(spark, f"{path}/groups", hashed(schemas.SUMMARY_KEYS, buckets))

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Micro-batch function over rows of :func:`both_streams`."""
        decoded = decoded_results(batch.filter("is_message"), keep=[], fields=COUNTS).filter(F.col(KEY).isNotNull())
        results = decoded.groupBy(*COUNTS).agg(F.count(F.lit(1)).alias("n")).persist()
        bios = _biographies(batch.filter("not is_message")).persist()
        try:
            if self.groups.batch() is None or self.groups.batch() < batch_id:
                self.groups.add(self._changes(results, bios), COUNTED, "pairs", batch=batch_id)
            self.results.add(results, COUNTS, "n", batch=batch_id)
            self.bios.merge_latest(bios, [KEY], ORDER, batch=batch_id)
        finally:
            results.unpersist()
            bios.unpersist()

    def _changes(self, results: DataFrame, bios: DataFrame) -> DataFrame:
        held = self.bios.around(results)
        known = bios if held is None else latest(held.unionByName(bios), [KEY], ORDER)
        pairs = results.join(known.withColumn("sign", F.lit(1)), KEY).select(*COUNTED, "sign", "n")
        waiting = self.results.around(bios)
        if waiting is not None:
            changed = signed_changes(self.bios.around(bios), bios, [KEY])
            pairs = pairs.unionByName(waiting.join(changed, KEY).select(*COUNTED, "sign", "n"))
        usable = pairs.filter(" and ".join(f"{m} is not null" for m in MEASURES))
        return usable.groupBy(*COUNTED).agg(F.sum(F.col("sign") * F.col("n")).alias("pairs")).filter("pairs != 0")

    def summary(self) -> DataFrame:
        """Groups with their number of results and averages."""
        return averages(self.groups.read(), F.sum("pairs").alias("results"))
