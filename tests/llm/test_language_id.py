import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_rows_equal, read_rows
from wreckoner.llm import queries
from wreckoner.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_models,
)

PIECES = [b" a", b"ab", b"ba", b"aba", b" ab", "é".encode()]
VOCABULARY = sorted({*PIECES, *(bytes([byte]) for byte in range(256))})
EXAMPLES = [(1, "abab aba, AB abab", "one"), (2, "bé baba éé", "two"), (3, "zzz", None)]


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece in VOCABULARY:
        if word.startswith(piece):
            yield from (
                [piece, *rest] for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(
        make_documents_df(spark, EXAMPLES), PIECES, iterations=1
    )


def test_likelihood_sums_over_all_segmentations(models):
    def likelihood(word, language):
        log_probs = dict(
            zip(VOCABULARY, models.log_probabilities[:, language].tolist())
        )
        return sum(
            math.exp(sum(map(log_probs.get, pieces)))
            for pieces in enumerate_segmentations(word.encode())
        )

    expected = [
        sum(math.log(likelihood(w, i)) for w in (" ababa", " éx", " ababa"))
        for i in (0, 1)
    ]
    assert models.log_likelihoods(pa.array(["Ababa, éx 42 ababa"]))[0] == pytest.approx(
        expected, 1e-5
    )


def test_em_iteration_weights_piece_counts_by_posterior(models):
    expected_counts = Counter()
    for word in (b" abab", b" aba", b" ab", b" abab"):
        segmentations = {
            tuple(pieces): len(VOCABULARY) ** -len(pieces)
            for pieces in enumerate_segmentations(word)
        }
        for pieces, weight in segmentations.items():
            for piece in pieces:
                expected_counts[piece] += weight / sum(segmentations.values())
    expected_probs = [
        expected_counts[piece] / expected_counts.total() for piece in VOCABULARY
    ]
    assert np.exp(models.log_probabilities[:, 0]) == pytest.approx(
        expected_probs, abs=1e-3
    )


def test_tie_resolves_to_first_language_and_fails_confidence_filter(spark):
    docs = make_documents_df(
        spark, [(1, "ab", "two"), (2, "ab", "one"), (3, "1 2 …", None)]
    )
    models = train_language_models(docs, PIECES, iterations=1)
    assert_rows_equal(
        identify_languages(docs, models),
        [(1, "one", 0.5), (2, "one", 0.5), (3, "und", 0.0)],
    )
    assert_rows_equal(filter_by_language_score(docs, models), [])


def test_duplicates_do_not_shrink_training_sample(spark):
    unique_rows = [(n, generate_text(n, 5), "one") for n in range(60)]
    baseline, with_duplicates = (
        train_language_models(
            make_documents_df(spark, rows), PIECES, docs_per_language=30, iterations=1
        )
        for rows in (unique_rows, unique_rows + unique_rows[:1] * 3_000)
    )
    assert with_duplicates.log_probabilities == pytest.approx(
        baseline.log_probabilities
    )


def test_long_text_is_not_truncated(spark, models):
    docs = make_documents_df(spark, [(1, "abab " * 20_000 + "éé bé " * 30_000)])
    assert identify_languages(docs, models).first().lang_pred == "two"


def test_accuracy_on_held_out_documents(spark, typical_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(typical_dir, "documents")}
    held_out = (
        queries.document_languages(spark, typical_dir).filter("held_out").collect()
    )
    assert len(held_out) > 200
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
