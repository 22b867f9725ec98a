import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_documents_df, mutate, generate_text, run_sql, words_of
from tests.support import assert_rows_equal
from wreckoner.llm import queries, queries_sql
from wreckoner.llm.substring_dedup import remove_repeated_spans
from wreckoner.llm.suffix_automaton import SuffixAutomaton
from wreckoner.llm.words import split_words


def mark_repeated_words(texts, reference_texts, ngram_size):
    def get_ngrams(text):
        words = words_of(text)
        return [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]

    counts = Counter(ngram for text in reference_texts for ngram in get_ngrams(text))
    for text in texts:
        starts = [i for i, ngram in enumerate(get_ngrams(text)) if counts[ngram] > 1]
        marked = {start + offset for start in starts for offset in range(ngram_size)}
        yield [i in marked for i in range(len(words_of(text)))]


small_vocabulary_texts = st.lists(
    st.lists(st.sampled_from("abc"), max_size=30).map(" ".join), min_size=1, max_size=4
)


@settings(deadline=None, database=None)
@given(small_vocabulary_texts, small_vocabulary_texts, st.integers(1, 5))
def test_suffix_automaton_marks_ngrams_repeated_in_passages(
    passages, texts, ngram_size
):
    automaton = SuffixAutomaton(
        pa.array(passages), np.array([2] + [1] * (len(passages) - 1))
    )
    mask = automaton.repeated_words(split_words(pa.array(texts)), ngram_size)
    assert mask.tolist() == sum(
        mark_repeated_words(texts, [passages[0], *passages], ngram_size), []
    )


@pytest.mark.parametrize(
    "layout",
    [
        {},
        {"shard_words": 900, "broadcast_shards": 0},
        {"shard_words": 900, "broadcast_shards": 2, "crowded_passages": 2},
    ],
    ids=["broadcast", "routed", "mixed_and_crowded"],
)
def test_removed_words_are_independent_of_shard_layout(spark, layout):
    rng = random.Random(1)
    shared_words = generate_text(0, 400).split()
    texts = [" ".join(mutate(shared_words, 25, "xyz", rng)) for _ in range(4)]
    texts += [
        f"{generate_text(n, n % 9)} {generate_text(99, 10 + n % 4)}\n{generate_text(-n, 12)}"
        for n in range(1, 60)
    ]
    texts += [
        " ".join(rng.choices("ab", k=90)),
        "la " * 13,
        "lo " * 12,
        generate_text(200, 50),
        None,
    ]
    result = remove_repeated_spans(
        make_documents_df(spark, enumerate(texts)), 12, **layout
    )
    for row, text, mask in zip(
        sorted(result.collect()),
        texts,
        mark_repeated_words(texts, texts, 12),
        strict=True,
    ):
        assert (row.n_words, row.n_removed) == (len(mask), sum(mask))
        assert words_of(row.text) == [
            word for word, is_repeated in zip(words_of(text), mask) if not is_repeated
        ]


def test_spans_are_maximal_and_surrounding_whitespace_is_preserved(spark):
    docs = make_documents_df(
        spark, [(1, "keep\tthis a b  c d\nand this"), (2, "a b c"), (3, "b c\nd")]
    )
    first = min(remove_repeated_spans(docs, 3).collect())
    assert (first.spans, first.text) == ([(2, 6)], "keep\tthis \nand this")


def test_digests_match_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.REPEATED_SPAN_DIGESTS)
    assert_rows_equal(queries.repeated_span_digests(spark, corpus_dir), expected)
