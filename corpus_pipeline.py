"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every
stage except the last returns documents with the same columns as its input.

When run as a script, it writes the assembled sequences instead of the packing manifest.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from adstrata.llm import tables
from adstrata.llm.decontamination import drop_contaminated
from adstrata.llm.frames import materialize
from adstrata.llm.line_dedup import drop_duplicate_lines
from adstrata.llm.minhash import MinHashConfig
from adstrata.llm.near_dedup import drop_near_duplicates
from adstrata.llm.packing import assemble_sequences, pack_documents
from adstrata.llm.quality import drop_low_quality
from adstrata.llm.queries import packing_encoder, build_packing_manifest


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each in only one document."""
    deduped_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, MinHashConfig(percent=80, shingle_words=5))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, tables.benchmark(spark, data_dir), window=10)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Build the packing manifest for 2048-token sequences, grouping similar documents together."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple] = STAGES
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``, materializing each stage's output."""
    docs = tables.documents(spark, data_dir)
    for _, stage in stages:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Clean a corpus and store it as sequences of 2048 token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", False).getOrCreate()
    segments_df = pack_documents(
        run(spark, args.data_dir, STAGES[:-1]), packing_encoder(spark)
    )
    assemble_sequences(segments_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
