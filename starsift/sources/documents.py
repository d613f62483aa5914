"""Writer for JSON Lines collections that can be bulk imported into a document store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.sources.files import replacing

DOCUMENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def write_collection(
    df: DataFrame, out_dir: str, name: str, batch_size: int
) -> DataFrame:
    """Replace a collection with one JSON document per row and at most ``batch_size`` documents per file.

    Missing values are written as explicit nulls and timestamps as UTC strings. Returns the written
    lines in a ``document`` column.
    """
    path = f"{out_dir}/{name}"
    with replacing(df.sparkSession, path) as write_path:
        df.write.options(
            ignoreNullFields=False,
            timeZone="UTC",
            timestampFormat=DOCUMENT_TIME_FORMAT,
            maxRecordsPerFile=batch_size,
        ).json(write_path)
    return df.sparkSession.read.schema("document string").text(path, lineSep="\n")
