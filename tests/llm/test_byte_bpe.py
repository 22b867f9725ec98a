import random
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql.functions import col

from tests.llm.corpus import make_documents_df
from tests.support import assert_rows_equal, read_rows
from wreckoner.llm import queries
from wreckoner.llm.bpe_vocabulary import Vocabulary
from wreckoner.llm.byte_bpe import SPLIT_PATTERN, Tokenizer

FRAGMENTS = [
    *"aabe.-=01 \n\t'",
    "'ll",
    " the",
    "ß",
    "ñ",
    "日本",
    "ы",
    "🚗",
    " ",
    "\x1c",
    "\x85",
    "<|endoftext|>",
]


def generate_random_text(rng, n_runs):
    runs = (
        rng.choice(FRAGMENTS) * rng.choice([1, 1, 1, 2, 5, 70]) for _ in range(n_runs)
    )
    return "".join(runs)[: rng.randint(0, 10 * n_runs)]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(queries.resolve_tokenizer_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def tokenizer(spark, vocabulary):
    return Tokenizer(spark, vocabulary)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **options).encode_ordinary


def test_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, tokenizer, expected_ids
):
    rng = random.Random(1)
    tokens = [token.decode(errors="ignore") for token in vocabulary.ranks]
    concatenated = "".join(
        token.strip() + rng.choice(["", "", " "])
        for token in rng.sample(tokens, 20_000)
    )
    texts = [
        *(generate_random_text(rng, 30) for _ in range(600)),
        "\n".join(tokens),
        concatenated,
    ]
    encoded = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    assert_rows_equal(
        encoded.withColumn("bytes", tokenizer.decode("ids")),
        [
            (doc_id, expected_ids(text), text.encode())
            for doc_id, text in enumerate(texts)
        ],
    )


def test_incremental_edit_and_append_match_full_encoding(
    spark, tokenizer, expected_ids
):
    rng, edits, expected = random.Random(2), [], []
    for case_id in range(300):
        text, replacement, suffix = (
            generate_random_text(rng, 8),
            generate_random_text(rng, 1),
            generate_random_text(rng, 1),
        )
        start, end = sorted(rng.randint(0, len(text)) for _ in range(2))
        edits.append((case_id, text or None, start, end, replacement or None, suffix))
        final_text = text[:start] + replacement + text[end:] + suffix
        expected.append((case_id, final_text, expected_ids(final_text), True))
    df = spark.createDataFrame(
        edits, "n int, text string, a int, b int, new string, more string"
    )
    edited = tokenizer.edit(
        tokenizer.prefix_table("text"), *map(col, ("a", "b", "new"))
    )
    table = tokenizer.append(edited, col("more"))
    matches_rebuild = table == tokenizer.prefix_table(table["text"])
    assert_rows_equal(
        df.coalesce(1).select(
            "n", table["text"], tokenizer.ids(table), matches_rebuild
        ),
        expected,
    )


def test_round_trip_digests_match_sha256_of_ids_and_text(
    spark, corpus_dir, expected_ids
):
    def compute_digests(doc):
        text = doc["text"] or ""
        ids = expected_ids(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        return doc["doc_id"], len(ids), *digests

    assert_rows_equal(
        queries.token_round_trips(spark, corpus_dir),
        map(compute_digests, read_rows(corpus_dir, "documents")),
    )


def test_vocabulary_rejects_missing_bytes_and_unreachable_tokens():
    byte_tokens = [bytes([byte]) for byte in range(256)]
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary(byte_tokens[1:])
    with pytest.raises(ValueError, match="abc"):
        Vocabulary([*byte_tokens, b"abc"])
