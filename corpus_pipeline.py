"""Preprocess raw documents into token ids for training.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its result is
checkpointed to Parquet, so losing an executor does not recompute completed stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from wreckoner.llm.bpe_vocabulary import Vocabulary
from wreckoner.llm.byte_bpe import Tokenizer
from wreckoner.llm.decontamination import drop_contaminated, split_answers
from wreckoner.llm.jaccard_join import drop_near_duplicates
from wreckoner.llm.language_id import (
    filter_by_language_score,
    read_pieces,
    train_language_models,
)
from wreckoner.llm.line_dedup import drop_repeated_lines
from wreckoner.llm.queries import (
    PIECE_FILE,
    RANK_FILE,
    read_table,
    resolve_tokenizer_path,
)
from wreckoner.llm.tasks import checkpoint_to_storage
from wreckoner.sources.scratch import temporary_folder


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in ``lang``.

    Texts that are null or contain no letters are dropped. A null ``lang`` does not exclude a row,
    but if it is null in every row, there are no training labels and the result is empty.
    """
    return filter_by_language_score(
        docs,
        train_language_models(docs, read_pieces(resolve_tokenizer_path(PIECE_FILE))),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop emptied documents and update ``n_chars``."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group. Documents without words are not grouped."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``, if there are any."""
    return drop_contaminated(
        docs, split_answers(read_table(spark, sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` (empty for null text) and flag if it round-trips."""
    tokenizer = Tokenizer(spark, Vocabulary.read(resolve_tokenizer_path(RANK_FILE)))
    original_bytes = coalesce("text", lit("")).cast("binary")
    return docs.withColumn("coded", tokenizer.round_trip("text")).select(
        "doc_id",
        "lang",
        "source",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        col("coded.ids").alias("token_ids"),
        (col("coded.decoded") == original_bytes).alias("round_trips"),
    )


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir``."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir)
    with temporary_folder(spark) as checkpoint_dir:
        for _, stage in filter_stages:
            docs = checkpoint_to_storage(stage(spark, docs, sf_dir), checkpoint_dir)
        return checkpoint_to_storage(final_stage(spark, docs, sf_dir))
