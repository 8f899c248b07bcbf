"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. Its result is materialized as Parquet on shared storage, so losing an executor only recomputes
part of one stage. Filter stages preserve the schema and values of the rows they keep, and accept empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretable.llm.decontamination import drop_contaminated
from featuretable.llm.near_duplicates import drop_near_duplicates
from featuretable.llm.packing import pack_documents
from featuretable.llm.quality import drop_low_quality
from featuretable.llm.queries import (
    SEQUENCE_END_ID,
    SEQUENCE_TOKENIZER,
    read_table,
    toxicity_model,
)
from featuretable.llm.stages import describe_stages, publish_stages, fingerprint_tables
from featuretable.llm.tokens import get_tokenizer_path
from featuretable.llm.toxicity import drop_toxic
from featuretable.runtime import materialize_table
from featuretable.session import create_session

INPUT_TABLES = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty, very short, repetitive, or outliers for their language and source.

    Long texts are evaluated without truncation. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``.

    A text of any length is dropped if any of its windows is toxic. Null and empty texts have no features and are
    scored at the classifier's base rate. Duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of duplicate rows and identical or similar texts.

    Null and empty texts count as duplicates of each other. Long texts are compared without truncation. Null ids sort
    last, and ties on id and text are broken by a hash of the remaining columns.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts never match and are kept. Long texts are searched without truncation. Duplicate rows are kept
    or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum, and its position in a packed sequence.

    A null or empty text yields one chunk containing the end-of-sequence id. Texts over 2,048 tokens are split into
    multiple chunks. Duplicate rows are each packed separately.
    """
    chunks_df = pack_documents(
        docs, get_tokenizer_path(SEQUENCE_TOKENIZER), SEQUENCE_END_ID
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. The result is valid for the lifetime of the Spark application."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Like :func:`run`, but persist and return each stage's output. Reruns resume after the last completed stage."""
    fingerprint = fingerprint_tables(spark, sf_dir, INPUT_TABLES)
    return publish_stages(
        read_table(spark, sf_dir, "documents"), STAGES, sf_dir, output_dir, fingerprint
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Publish all stages from the command line and print the row count after each one."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help=f"folder with the tables {', '.join(INPUT_TABLES)}",
    )
    parser.add_argument(
        "--out-dir",
        required=True,
        help="folder to publish into; name it again to resume a run",
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session()
    results = publish(spark, options.data_dir, options.out_dir)
    print(describe_stages(read_table(spark, options.data_dir, "documents"), results))


if __name__ == "__main__":
    main()
