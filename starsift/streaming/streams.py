"""Streaming sources that read a landing directory, and sinks that append or upsert to a table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starsift.operators.cleaning import clean_reviews
from starsift.sources import schemas
from starsift.sources.versioned import VersionedTable

FILES_PER_BATCH = 1000


def read_review_stream(
    spark: SparkSession,
    landing_dir: str,
    files_per_batch: int,
    schema: str = schemas.REVIEWS,
) -> DataFrame:
    """Return a stream of cleaned reviews from the Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return clean_reviews(reader.parquet(landing_dir))


def read_feed_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int, *columns: str
) -> DataFrame:
    """Stream cleaned, deduplicated reviews from an at-least-once feed, optionally selecting ``columns``.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state store retains
    every ``feed_id``. Use the RocksDB state store for long-running feeds.
    """
    reviews = read_review_stream(
        spark, landing_dir, files_per_batch, schemas.REVIEW_FEED
    )
    return (reviews.select("feed_id", *columns) if columns else reviews).dropDuplicates(
        ["feed_id"]
    )


@dataclass(frozen=True)
class StreamOutput:
    """A streaming sink with its output path, checkpoint location and trigger.

    Without an ``interval``, the query processes the available files and stops; with one, such as
    ``'1 minute'``, it keeps polling for new files. In both modes a new run resumes from the checkpoint.
    """

    out_dir: str
    name: str
    interval: str | None = None

    @property
    def path(self) -> str:
        return f"{self.out_dir}/{self.name}"

    def append(self, df: DataFrame) -> DataFrame:
        """Append every row exactly once to a Parquet table, and return the table."""
        self._run(df.writeStream.format("parquet").option("path", self.path))
        return df.sparkSession.read.schema(df.schema).parquet(self.path)

    def upsert(
        self,
        changes: DataFrame,
        table: VersionedTable,
        transform: Callable[[DataFrame, int], DataFrame] | None = None,
        first_version: int = 0,
    ) -> DataFrame:
        """Upsert each micro-batch as a new version, starting at ``first_version``, and return the table.

        If given, ``transform`` takes a micro-batch and its version and returns the rows to upsert.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            version = first_version + batch_id
            if not table.upsert(
                transform(batch_df, version) if transform else batch_df, version
            ):
                # A replayed batch is already written, but must still be consumed for Spark to commit its state.
                batch_df.write.format("noop").mode("append").save()

        self._run(changes.writeStream.outputMode("update").foreachBatch(upsert_batch))
        return table.read()

    def _run(self, writer: DataStreamWriter) -> None:
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        writer.option(
            "checkpointLocation", f"{self.path}_progress"
        ).start().awaitTermination()
