"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory with
the labels and benchmark tables. Filter stages return the retained rows with all columns unchanged.
As elsewhere in `weirhouse.llm`, null text is treated as empty, rows with a null id are dropped,
rows are deduplicated by id, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from weirhouse.llm.corpus import (
    materialize_to_scratch,
    deduplicate_by_key,
    exclude_documents,
)
from weirhouse.llm.decontamination import find_contamination
from weirhouse.llm.exact_duplicates import find_exact_duplicates
from weirhouse.llm.near_duplicates import cluster_near_duplicates
from weirhouse.llm.packing import pack_documents, explode_pieces
from weirhouse.llm.queries import train_lexicon
from weirhouse.llm.toxicity import score_toxicity
from weirhouse.session import build_session
from weirhouse.sources.tables import read_table
from weirhouse.storage import release_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon trained on the labels table."""
    return _drop_rejected_docs(
        docs, score_toxicity(docs, train_lexicon(spark, sf_dir)).filter("toxic")
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text, keeping the lowest id."""
    return _drop_rejected_docs(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the lowest id in each near-duplicate cluster."""
    return _drop_rejected_docs(docs, cluster_near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have an exact phrase match with the benchmark table."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _drop_rejected_docs(
        docs, find_contamination(docs, benchmark, slop=0).filter("contaminated")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return one row of token ids per piece."""
    return explode_pieces(pack_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "folder", help="holds the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.folder).write.parquet(args.output)


def _drop_rejected_docs(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    return exclude_documents(
        deduplicate_by_key(docs), materialize_to_scratch(rejected_docs.select("doc_id"))
    )


if __name__ == "__main__":
    main()
