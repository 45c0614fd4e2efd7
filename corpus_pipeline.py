"""Five-stage pipeline that turns raw documents into training shards.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. Each stage consumes the previous stage's full output, and all but the last preserve the input
columns. The classifier rejects null and blank texts, and near-deduplication keeps one copy of any duplicate rows.
Every stage returns an empty result for empty input.
"""

import argparse
import json
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changemill.llm.compression_classifier import train_classifier
from changemill.llm.decontamination import decontaminate
from changemill.llm.mixing import mix_sources
from changemill.llm.queries import (
    MIX_CONFIG,
    SHARDS,
    read_corpus_table,
    read_training_labels,
)
from changemill.llm.sharding import assign_shards, write_shards
from changemill.llm.simhash import drop_near_duplicates
from changemill.session import build_session
from changemill.sources.files import HadoopFolder
from changemill.sources.published import publish_folders
from changemill.sources.scratch import IterationMaterializer

# Lineage file in each stage's folder: the corpus path, then one line with a unique ID per write up to this stage.
_ORIGIN = "_origin"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and return the documents it accepts."""
    return train_classifier(docs, read_training_labels(spark, sf_dir)).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, according to its source's weight."""
    return mix_sources(docs, MIX_CONFIG)


def pack_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row of the mix a shard and a slot within that shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", pack_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet, so losing an executor recomputes at most one stage. The output is
    deleted once the next stage has been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    materializer = IterationMaterializer(spark, "pipeline")
    for _, stage in STAGES:
        docs = materializer.advance(stage(spark, docs, sf_dir))
    return docs


def run_resumably(
    spark: SparkSession, sf_dir: str, work_dir: str
) -> dict[str, DataFrame]:
    """Return each stage's output by name, checkpointing it to a folder of that name so a failed run can resume.

    A stage is skipped only if its checkpoint was built from the previous stage's current checkpoint. The corpus is
    identified by path only, so use a new ``work_dir`` after changing its tables.
    """
    work_folder = HadoopFolder(spark, work_dir)
    lineage = sf_dir
    results = {}
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        lineage_file = f"{name}/{_ORIGIN}"
        if (
            not work_folder.exists(lineage_file)
            or work_folder.read_text(lineage_file).rpartition("\n")[0] != lineage
        ):
            publish_folders(
                spark,
                work_dir,
                {name: partial(_store, stage(spark, docs, sf_dir), lineage)},
            )
        docs = results[name] = spark.read.parquet(f"{work_folder.path}/{name}")
        lineage = work_folder.read_text(lineage_file)
    return results


def _store(docs: DataFrame, lineage: str, path: str) -> None:
    docs.write.parquet(path)
    HadoopFolder(docs.sparkSession, path).write_text(
        _ORIGIN, f"{lineage}\n{uuid.uuid4().hex}"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Write the training shards of a corpus, and print as JSON how many rows each stage returned."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "work_dir",
        help="the folder for each stage's result and the shards; repeat it to resume",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    results = run_resumably(spark, args.corpus, args.work_dir)
    *_, sharded_df = results.values()
    publish_folders(spark, args.work_dir, {"shards": partial(write_shards, sharded_df)})
    print(json.dumps({name: df.count() for name, df in results.items()}))


if __name__ == "__main__":
    main()
