"""Preprocessing pipeline that turns raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its
result is checkpointed to Parquet, so losing an executor only recomputes the current stage. All
stages except the last preserve the input columns, whatever the schema, and every stage returns an
empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tidemark.llm.jobs import pack_documents, read_table
from tidemark.llm.language_id import filter_by_language_score, train_language_profiles
from tidemark.llm.packing import write_buckets
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.simhash_dedup import drop_near_duplicates
from tidemark.scratch import RollingCheckpoint
from tidemark.session import apply_defaults, build_session

# About 50 short words, so that duplicate passages longer than 50 words are not missed.
MIN_DUPLICATE_BYTES = 250


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or aren't mostly in one of the labelled languages.

    Language profiles are trained on rows with a ``lang`` label; if there are none, the result is
    empty. Unlabelled and duplicate rows are filtered like any other row.
    """
    apply_defaults(spark)
    return filter_by_language_score(docs, train_language_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group (nulls last).

    Identical rows count as duplicates, as do all texts that are null or contain no words.
    """
    apply_defaults(spark)
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least ``MIN_DUPLICATE_BYTES`` and recompute ``n_chars``.

    Rows whose text is null or ends up blank are dropped, including duplicate rows of that length.
    """
    apply_defaults(spark)
    deduplicated_df = remove_repeats(docs, MIN_DUPLICATE_BYTES).filter(
        col("text").rlike(r"\S")
    )
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split into power-of-two-length sequences; null text yields only an EOS token."""
    apply_defaults(spark)
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training sequences."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.save(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the training sequences of a corpus, with a subfolder for each length."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args()
    write_buckets(run(build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
