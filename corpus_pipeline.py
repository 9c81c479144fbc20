"""Turn raw documents into packed training sequences.

The pipeline removes toxic documents, exact duplicates, near duplicates and documents contaminated
by the benchmark, in that order, then packs the rest. Each stage reads the Parquet table written by
the previous one. All stages but the last preserve the input schema and leave kept rows unchanged.

Null and empty texts pass the toxicity and contamination filters and are duplicates of each other,
so one of them is kept. Null ids rank last during deduplication, repeated rows count as duplicates,
and empty input gives empty output. No stage truncates long texts, and extra columns pass through
the filters regardless of their names.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py FOLDER OUTPUT
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starcast.llm import jobs
from starcast.llm.decontamination import drop_contaminated
from starcast.llm.exact_dedup import drop_exact_duplicates
from starcast.llm.jaccard_join import drop_near_duplicates
from starcast.session import get_or_create_session
from starcast.sources.outputs import write_table
from starcast.sources.scratch import new_scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents in ``sf_dir`` and drop toxic rows."""
    return jobs.fit_toxicity_classifier(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical up to whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from the benchmark, or an entire shorter item."""
    return drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packing manifest that assigns each document chunk to a 2048-token sequence."""
    return jobs.packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. ``sf_dir`` must also hold ``labels`` and ``benchmark``."""
    return _apply_stages(STAGES, spark, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Like ``run``, but write the packed token id sequences instead of the packing manifest."""
    with scratch_scope(spark):
        write_table(
            jobs.packed_sequences(_apply_stages(STAGES[:-1], spark, sf_dir)), output
        )


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in stages:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new path for the table of token sequences")
    args = parser.parse_args()
    write_sequences(
        get_or_create_session("starcast corpus pipeline"), args.folder, args.output
    )


if __name__ == "__main__":
    main()
