"""Jobs that run each corpus operator on the tables in a data directory, with production parameters.

Training jobs hold out one fold of the documents for evaluation. Jobs that rewrite text return
digests, so that two runs can be compared without storing another copy of the text.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from wreckoner.llm.bpe_vocabulary import Vocabulary
from wreckoner.llm.byte_bpe import Tokenizer
from wreckoner.llm.context_mixing import mixing_scores, train_mixing_model
from wreckoner.llm.decontamination import flag_contaminated, split_answers
from wreckoner.llm.jaccard_join import jaccard_components
from wreckoner.llm.language_id import (
    identify_languages,
    read_pieces,
    train_language_models,
)
from wreckoner.llm.line_dedup import dedup_lines
from wreckoner.llm.quality_rules import evaluate_quality
from wreckoner.llm.sharding import assign_shards, build_shared_line_links
from wreckoner.llm.substring_dedup import remove_repeated_spans
from wreckoner.llm.tasks import DOC_KEY, key_columns
from wreckoner.llm.toxicity import score_toxicity, train_toxicity
from wreckoner.llm.unigram import compute_unigram_scores
from wreckoner.sources.tables import table_path

PIECE_FILE = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the ``doc_id`` string hashes (CRC-32) to ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which ones."""
    benchmark_items = split_answers(read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(read_table(spark, data_dir), benchmark_items)


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict the language of every document with models trained on 75% of the corpus."""
    docs = read_table(spark, data_dir)
    is_held_out = in_fold(2, 4)
    pieces = read_pieces(resolve_tokenizer_path(PIECE_FILE, tokenizer_dir))
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~is_held_out), pieces)
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_span_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 35 words and return a digest of the remaining words."""
    deduped = remove_repeated_spans(read_table(spark, data_dir), min_words=35)
    normalized_text = trim(regexp_replace("text", r"\s\s+|[\t-\r]", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    tokenizer = Tokenizer(
        spark, Vocabulary.read(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    )
    tokenized = read_table(spark, data_dir).withColumn(
        "coded", tokenizer.round_trip("text")
    )
    return tokenized.select("doc_id", "coded.*").select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality thresholds for its language and source."""
    return evaluate_quality(read_table(spark, data_dir)).drop(
        "n_lines", "n_letters", "n_capitals"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards, co-locating duplicates and near-duplicates.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would
    require a full reassignment.
    """
    docs = read_table(spark, data_dir)
    return assign_shards(docs, build_shared_line_links(docs), n_shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with context-mixing and unigram models trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir)
    is_held_out = in_fold(2, 7)
    context_scores = mixing_scores(docs, train_mixing_model(docs.filter(~is_held_out)))
    scored = context_scores.join(compute_unigram_scores(docs, ~is_held_out), DOC_KEY)
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read_table(spark, data_dir), shingle_words=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on 80% of the documents and their labels."""
    docs = read_table(spark, data_dir)
    is_held_out = in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = score_toxicity(docs, train_toxicity(docs.filter(~is_held_out), labels))
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 3 of an earlier line."""
    return dedup_lines(read_table(spark, data_dir))
