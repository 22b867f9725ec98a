import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_rows_equal, read_rows
from wreckoner.llm import queries
from wreckoner.llm.decontamination import find_leaks
from wreckoner.llm.wand import BlockMaxIndex


@pytest.mark.parametrize("threshold", [1, 60, 150, 400])
def test_wand_retrieval_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(threshold)
    term_probs = 1 / np.arange(1, 81) ** 0.8
    impacts = (rng.random((300, 80)) < term_probs) * np.ceil(
        rng.pareto(1.5, (300, 80)) * 8
    ).astype(int)
    query_matrix = rng.random((200, 80)) < term_probs
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(terms, entries, impacts[entries, terms])
    query_ids, terms = np.nonzero(query_matrix)
    actual = index.retrieve(
        np.tile(query_ids, 2), np.tile(index.term_numbers(terms), 2), threshold
    )
    scores = query_matrix @ impacts.T
    expected = [(*pair, scores[pair]) for pair in zip(*np.nonzero(scores >= threshold))]
    assert expected and sorted(map(tuple, actual)) == expected


@pytest.mark.parametrize("shard_words", [10_000, 200])
def test_detects_leaks_at_any_offset_and_verifies_word_order(spark, shard_words):
    question = generate_text(1, 30)
    answer = generate_text(2, 10)
    long_question = generate_text(3, 300)
    items = spark.createDataFrame(
        [(1, question, answer), (2, long_question, None), (3, "too short", "to leak")],
        "item_id int, question string, answer string",
    )
    reworded = question.split()
    reworded[10] = reworded[20] = "changed"
    texts = [
        f"{generate_text(4, 9_000)} {question} {answer}",
        f"{generate_text(5, 50)} “{question.upper().replace(' ', ', ')}”?",
        f"{' '.join(reworded)}\n{answer}",
        f"{generate_text(6, 33)} {long_question}",
        " ".join(reversed(f"{question} {answer}".split())),
        " ".join(question.split()[:8]),
        "too short to leak",
    ]
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)), items, shard_words=shard_words
    )
    assert_rows_equal(
        leaks.select("_doc", "item_id", "question_overlap", "answer_overlap"),
        [(0, 1, 1.0, 1.0), (1, 1, 1.0, 0.0), (2, 1, 28 / 30, 1.0), (3, 2, 1.0, 0.0)],
    )


def test_detects_long_verbatim_excerpt_regardless_of_overlap_ratio(spark):
    words = generate_text(1, 300).split()
    items = spark.createDataFrame(
        [(1, " ".join(words[:225]), " ".join(words[225:]))],
        "item_id int, question string, answer string",
    )
    excerpts = [words[:130], words[50:63], words[219:232], words[50:62]]
    texts = [
        f"{generate_text(2, 120)} {' '.join(excerpt)} {generate_text(3, 90)}"
        for excerpt in excerpts
    ]
    split_excerpt = [" ".join(words[:10]), " ".join(words[10:20])]
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts + split_excerpt)), items
    )
    assert_rows_equal(
        leaks.filter("score > 0").select("_doc", "question_overlap", "answer_overlap"),
        [(0, 130 / 225, 0.0), (1, 13 / 225, 0.0), (2, 6 / 225, 7 / 75)],
    )


def test_detects_answer_only_and_question_only_leaks(spark):
    answer = generate_text(1, 10)
    question = generate_text(2, 9)
    items = spark.createDataFrame(
        [(1, generate_text(3, 45), answer), (2, question, generate_text(4, 50))],
        "item_id int, question string, answer string",
    )
    texts = [
        f"{generate_text(5, 70)} {leaked_text} {generate_text(6, 70)}"
        for leaked_text in (answer, question)
    ]
    leaks = find_leaks(make_documents_df(spark, enumerate(texts)), items)
    assert_rows_equal(
        leaks.select("_doc", "item_id", "question_overlap", "answer_overlap"),
        [(0, 1, 0.0, 1.0), (1, 2, 1.0, 0.0)],
    )


def test_flags_only_documents_containing_benchmark_items(spark, typical_dir):
    items = [
        (item["item_id"], item["text"].casefold())
        for item in read_rows(typical_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: doc["text"].casefold()
        for doc in read_rows(typical_dir, "documents")
    }
    matches = {
        doc_id: [i for i, item in items if item in text]
        for doc_id, text in texts.items()
    }
    flagged = queries.benchmark_contamination(spark, typical_dir)
    assert any(matches.values())
    assert_rows_equal(
        flagged.select("doc_id", "contaminated", "item_ids"),
        [(doc_id, bool(ids), ids) for doc_id, ids in matches.items()],
    )
