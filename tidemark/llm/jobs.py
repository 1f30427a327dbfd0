"""Jobs that run the text operators on a directory's ``documents`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tidemark.llm.byte_bpe import decode, encode, read_ranks
from tidemark.llm.chunks import tokenizer_path
from tidemark.llm.columns import sanitize_text
from tidemark.llm.language_id import identify_languages, train_language_profiles
from tidemark.llm.language_model import score_texts, train_model
from tidemark.llm.packing import decompose, tokenize
from tidemark.llm.repeats import find_repeats
from tidemark.llm.simhash_dedup import group_near_duplicates
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.top_k import quantize, top_k
from tidemark.session import apply_defaults


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    apply_defaults(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and hashes of its ids and decoded bytes."""
    ranks = read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    encoded_df = encode(read_table(spark, data_dir, "documents"), ranks)
    return decode(encoded_df, ranks).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document segment's training sequence assignment and a checksum of its ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "tokens"
    )


def pack_documents(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into sequences of up to 4,096 word-level BPE tokens.

    Each sequence holds a single segment, so ``offset`` is always 0.
    """
    path = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return decompose(
        tokenize(documents_df, path, end_id=2), max_length=4096
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(tokens) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "bucket",
        "tokens",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbors of every 50th embedding by quantized inner product."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    vectors_df = vectors_df.withColumn("embedding", quantize(col("embedding"), 256))
    return top_k(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, flagging those over ``max_tokens``."""
    model_path = tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), model_path)
    over_limit = (col("n_tokens") > max_tokens).alias("over_limit")
    return counts_df.select("doc_id", _n_bytes(), "n_tokens", over_limit)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups_df = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, radius=4
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model and a unigram baseline.

    The model is trained on 90% of the documents.
    """
    documents_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(10, 0)
    )
    model = train_model(documents_df.filter("NOT held_out"))
    train_tokens = lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens")
    return score_texts(documents_df, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_length: int = 400
) -> DataFrame:
    """Return the size of each document's repeated passages and a hash of the remaining text."""
    return find_repeats(read_table(spark, data_dir, "documents"), min_length).select(
        "doc_id",
        _n_bytes(),
        expr(
            "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed"
        ),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and span count, training on 75% of documents."""
    documents_df = read_table(spark, data_dir, "documents")
    documents_df = documents_df.select("doc_id", "text", "lang", _is_held_out(4, 2))
    predictions_df = identify_languages(
        documents_df, train_language_profiles(documents_df.filter("NOT held_out"))
    )
    n_spans = size("spans").alias("n_spans")
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", n_spans)


def _n_bytes() -> Column:
    return octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes")


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold; null ids are never held out."""
    assigned_fold = crc32(col("doc_id").cast("string")) % num_folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")
