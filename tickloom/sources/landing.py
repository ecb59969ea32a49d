"""The landing zone: result topics stored as JSON Lines under ``TOPIC/date=YYYY-MM-DD``."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.decode import decode_records
from tickloom.session import create_empty_dataframe
from tickloom.settings import RESULT_TOPICS
from tickloom.sinks.append import append_once, get_receipt_path
from tickloom.sinks.deliveries import DeliveryRegistry
from tickloom.sinks.versions import VersionedDocument
from tickloom.storage import FILE_STREAM_OPTIONS, SharedPath

LINE_SCHEMA = (
    "topic string, landing_date date, payload string, "
    "source_block struct<file_name string, file_block_start bigint>"
)
RECORDS_PER_FILE = 1_000_000

# Records that cannot be landed are stored under this pseudo-topic, partitioned by arrival date.
QUARANTINE_FOLDER = "quarantine"


class LandingZone:
    """The folders below one root. Those of a compacted copy are found through its manifest.

    Reads see a delivery whole or not at all, although its files appear one by one.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.manifest = VersionedDocument(self.root / "_versions")
        self.deliveries = DeliveryRegistry(self.root / "_register" / "_versions")

    def folders(
        self, topic: str, dates: Iterable[dt.date] | None = None
    ) -> dict[dt.date, SharedPath]:
        """Return the topic's existing partition folders, optionally restricted to ``dates``."""
        generations = self.manifest.latest()
        if generations is None:
            folders_by_date = (self.root / topic).partitions("date")
        else:
            folders_by_date = {
                day: self.root / generation / topic / f"date={day}"
                for day, generation in generations.get(topic, {}).items()
            }
        selected_dates = (
            folders_by_date.keys()
            if dates is None
            else folders_by_date.keys() & set(map(str, dates))
        )
        return {
            dt.date.fromisoformat(day): folders_by_date[day]
            for day in sorted(selected_dates)
        }

    def sizes(self, dates: Sequence[dt.date] | None = None) -> Counter[dt.date]:
        """Return the total size of the result topics per date, in bytes."""
        bytes_by_date = Counter()
        for topic in RESULT_TOPICS:
            bytes_by_date.update(
                {
                    day: folder.size()
                    for day, folder in self.folders(topic, dates).items()
                }
            )
        return bytes_by_date

    def read(self, topic: str, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """Read the topic's lines. A missing folder is treated as empty; any other error fails the job."""
        return self.read_paths(topic, self.folders(topic, dates).values())

    def read_paths(self, topic: str, paths: Iterable[SharedPath]) -> DataFrame:
        """Read lines from ``paths``, which are date partitions of the topic or files within them."""
        paths_by_base = defaultdict(list)
        for path in map(str, paths):
            paths_by_base[path.rpartition("/date=")[0]].append(path)
        source_block = F.struct("_metadata.file_name", "_metadata.file_block_start")
        is_committed = self.deliveries.current().shown(F.col("_metadata.file_name"))
        scans = (
            self.spark.read.schema("value string, date date")
            .options(
                basePath=base_path, ignoreCorruptFiles=False, ignoreMissingFiles=False
            )
            .text(input_paths)
            .filter(is_committed)
            .select(F.lit(topic), "date", "value", source_block)
            for base_path, input_paths in paths_by_base.items()
        )
        return reduce(
            DataFrame.union, scans, create_empty_dataframe(self.spark, LINE_SCHEMA)
        )

    def read_all(self, dates: Sequence[dt.date] | None = None) -> DataFrame:
        """Read the lines of all three result topics."""
        return reduce(
            DataFrame.union, (self.read(topic, dates) for topic in RESULT_TOPICS)
        )

    def stream(self, topic: str, bytes_per_batch: int | None = None) -> DataFrame:
        """Stream the topic's lines, processing each file once, as soon as it appears."""
        if self.manifest.latest() is not None:
            raise ValueError(
                f"{self.root} is a compacted copy, whose new files repeat old lines; stream the original"
            )
        folder = self.root / topic
        folder.make_folder()
        reader = self.spark.readStream.options(**FILE_STREAM_OPTIONS)
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        partition_date = F.regexp_extract(
            "_metadata.file_path", r"/date=([^/]+)/[^/]+\z", 1
        )
        return reader.text(str(folder)).select(
            F.lit(topic).alias("topic"),
            partition_date.try_cast("date").alias("landing_date"),
            F.col("value").alias("payload"),
        )

    def append(
        self,
        lines_df: DataFrame,
        delivery_id: int | str,
        records_per_file: int = RECORDS_PER_FILE,
    ) -> int:
        """Append ``topic``, ``landing_date``, ``payload`` rows. Idempotent per ``delivery_id``.

        Returns the number of lines quarantined by this call.
        """
        delivery_id = str(delivery_id)
        if (
            get_receipt_path(self.root, delivery_id).exists()
            and delivery_id not in self.deliveries.current().unfinished
        ):
            return 0
        # Observe after the shuffle: operators upstream of an empty shuffle are pruned from the plan.
        observation = Observation()
        writer = (
            lines_df.select("topic", F.col("landing_date").alias("date"), "payload")
            .hint("rebalance", "topic", "date")
            .observe(
                observation,
                F.count_if(F.col("topic") == QUARANTINE_FOLDER).alias(
                    QUARANTINE_FOLDER
                ),
            )
            .write.format("text")
            .option("maxRecordsPerFile", records_per_file)
            .partitionBy("topic", "date")
        )
        is_new = append_once(
            writer,
            self.root,
            delivery_id,
            partial(landed_name, prefix=self.deliveries.begin(delivery_id)),
        )
        self.deliveries.finish(delivery_id)
        return observation.get[QUARANTINE_FOLDER] if is_new else 0

    def census(self, dates: Sequence[dt.date]) -> DataFrame:
        """Count all records and those missing a required field, per result topic and requested date."""
        dates = sorted(set(dates))
        date_column = F.explode(F.lit([str(day) for day in dates]).cast("array<date>"))
        topic_dates_df = (
            self.spark.range(1)
            .select(date_column.alias("landing_date"))
            .withColumn("topic", F.explode(F.lit(list(RESULT_TOPICS))))
        )
        decoded_dfs = (
            decode_records(self.read(topic, dates), topic, ())
            for topic in RESULT_TOPICS
        )
        return (
            reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                decoded_dfs,
                topic_dates_df,
            )
            .groupBy("topic", "landing_date")
            .agg(
                F.count("is_object").alias("record_count"),
                F.count("reject_reason").alias("incomplete_count"),
            )
            .withColumn("is_empty", F.col("record_count") == 0)
        )


def landed_name(written: str, prefix: str = "") -> str:
    """Map a file or folder name produced by Spark's text writer to its landing zone name."""
    return (
        written.removeprefix("topic=")
        if "=" in written
        else prefix + written.replace(".txt", ".json")
    )
