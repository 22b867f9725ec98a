"""A word unigram model with add-one smoothing, used as the baseline for language models."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, log10, zeroifnull

from wreckoner.llm.ragged import sizes_to_offsets, sums, to_lists, to_struct
from wreckoner.llm.tasks import (
    DOC_KEY,
    block_udf,
    key_columns,
    map_blocks,
    share,
    checkpoint_to_storage,
)
from wreckoner.llm.words import split_words
from wreckoner.operators.joins import join_adaptive_skew
from wreckoner.sources.scratch import temporary_folder

MAX_COMMON_WORDS = 1 << 19


def compute_unigram_scores(
    docs: DataFrame, is_training: Column, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Compute ``n_tokens``, ``n_known``, ``train_tokens`` and log10 ``base_score`` per ``DOC_KEY``.

    Tokens are a text's ASCII-lowercased words, followed by one end-of-text token. A token that
    occurs c times in the ``is_training`` rows, which contain N tokens of V types, has probability
    (c + 1) / (N + V + 1). Words are identified by a 64-bit hash.

    The counts of at most ``common_words`` words are broadcast, and the rest are joined. This keeps
    most tokens and all hot keys out of the shuffle without changing the result.
    """
    with temporary_folder(docs.sparkSession) as folder:
        train_texts = docs.where(is_training).select("text")
        counts = map_blocks(train_texts, _count_words, "word bigint, count bigint")
        counts = checkpoint_to_storage(
            counts.groupBy("word").agg(F.sum("count").alias("count")), folder
        )
        n_end_tokens = train_texts.count()
        n_words, vocab_size = counts.agg(zeroifnull(F.sum("count")), count("*")).first()
        is_common = col("count") >= _find_common_word_threshold(counts, common_words)
        common_counts = counts.where(is_common).toArrow()
        broadcast_counts = share(
            docs.sparkSession,
            pd.Series(*(common_counts[name].to_numpy() for name in ("count", "word"))),
        )
        score_udf = block_udf(
            lambda texts: _score_common_words(texts, broadcast_counts.value),
            "n_words bigint, n_common bigint, common_sum double, rare array<bigint>",
        )
        partial_scores = docs.select(*key_columns(), score_udf("text").alias("found"))
        partial_scores = checkpoint_to_storage(
            partial_scores.select(*DOC_KEY, "found.*"), folder
        )

        rare_words = partial_scores.select(*DOC_KEY, explode("rare").alias("word"))
        rare_stats = (
            join_adaptive_skew(rare_words, counts.where(~is_common), ["word"])
            .groupBy(*DOC_KEY)
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(col("count") + 1)).alias("rare_sum"),
            )
        )
        common_stats = partial_scores.groupBy(*DOC_KEY, "n_words", "n_common").agg(
            F.max("common_sum").alias("common_sum"), count("*").alias("repeats")
        )
        n_rare, rare_sum = (
            zeroifnull(name) / col("repeats") for name in ("n_rare", "rare_sum")
        )
        n_tokens = col("n_words") + 1
        train_tokens = n_words + n_end_tokens
        end_known = min(1, n_end_tokens)
        log_numerator_sum = (
            col("common_sum") + rare_sum + float(np.log10(n_end_tokens + 1))
        )
        log_denominator = float(np.log10(train_tokens + vocab_size + end_known + 1))
        return checkpoint_to_storage(
            common_stats.join(rare_stats, DOC_KEY, "left").select(
                *DOC_KEY,
                n_tokens.alias("n_tokens"),
                (col("n_common") + n_rare + end_known).cast("bigint").alias("n_known"),
                lit(train_tokens).cast("bigint").alias("train_tokens"),
                (log_numerator_sum - n_tokens * log_denominator).alias("base_score"),
            )
        )


def _find_common_word_threshold(counts: DataFrame, limit: int) -> int:
    """Return a power-of-two count threshold that at most ``limit`` words reach."""
    bits = length(F.bin("count")).alias("bits")
    for bit_length, n_words in sorted(
        counts.groupBy(bits).count().collect(), reverse=True
    ):
        limit -= n_words
        if limit < 0:
            return 1 << bit_length
    return 1


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return words.hashes().view(np.int64), words.offsets


def _count_words(block: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        pc.value_counts(_hash_words(block["text"])[0]).flatten(), ["word", "count"]
    )


def _score_common_words(texts: pa.Array, counts: pd.Series) -> pa.Array:
    word_hashes, offsets = _hash_words(texts)
    indices = counts.index.get_indexer(word_hashes)
    is_common = indices >= 0
    common_offsets = sizes_to_offsets(sums(is_common, offsets))
    return to_struct(
        n_words=np.diff(offsets),
        n_common=np.diff(common_offsets),
        common_sum=sums(
            np.log10(counts.to_numpy()[indices[is_common]] + 1.0), common_offsets
        ),
        rare=to_lists(word_hashes[~is_common], offsets - common_offsets),
    )
