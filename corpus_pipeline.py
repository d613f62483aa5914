"""Pipeline from raw documents to training sequences: filter, deduplicate, decontaminate, pseudonymise and pack."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.llm import stages
from starsift.sources.resumable import ResumableTables
from starsift.sources.tables import read_table, write_parquet
from starsift.workspace import resolve_output_dir

STAGES = [
    ("quality", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_of_near_duplicates),
    ("decontamination", stages.keep_uncontaminated),
    ("pseudonyms", stages.replace_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage's output is written to ``<out_dir>/<stage>`` and read back as the next stage's input.
    ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``. Restarting an interrupted
    run with the same ``out_dir`` resumes after the last completed stage, unless the input files,
    the pseudonymisation key, the tokenizer or the library version have changed.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    input_paths = [
        f"{sf_dir}/{table}.parquet" for table in ("documents", "labels", "benchmark")
    ]
    checkpoints = ResumableTables(
        spark, output_dir, input_paths, stages.get_stage_settings(spark)
    )

    def run_stage(
        name: str, stage: Callable[..., DataFrame], docs: DataFrame
    ) -> DataFrame:
        return write_parquet(stage(spark, docs, sf_dir), output_dir, name)

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoints.table(name, partial(run_stage, name, stage, docs))
    return docs
