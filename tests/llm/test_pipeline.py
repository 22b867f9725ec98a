import pytest

import corpus_pipeline
from tests.llm.conftest import LEAKED_TEXT, write_corpus
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal
from wreckoner.llm.queries import read_table
from wreckoner.llm.tasks import checkpoint_to_storage


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    footer = "Subscribe to our newsletter today"
    original = generate_text(1, 200)
    texts = {
        1: f"{original}\n{footer}",
        2: "12 34 !!",
        3: f"{generate_text(3, 50)}\n{footer}!",
        4: original,
        5: f"{original} with five more words added",
        6: f"{generate_text(6, 50)} {LEAKED_TEXT}",
    }
    data_dir = write_corpus(
        tmp_path, [(n, text, "en") for n, text in texts.items()], [(1, LEAKED_TEXT)]
    )
    docs, ids_per_stage = read_table(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir)
        assert result.dtypes == docs.dtypes
        docs = checkpoint_to_storage(result)
        ids_per_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_per_stage == [[1, 3, 4, 5, 6], [1, 3, 5, 6], [1, 3, 6], [1, 3]]
    remaining = [(1, texts[1]), (3, generate_text(3, 50))]
    assert_rows_equal(
        docs.select("doc_id", "text", "n_chars", "row"),
        [(n, t, len(t), "extra") for n, t in remaining],
    )


@pytest.mark.parametrize(
    ("corpus", "ids"),
    [("odd_rows", [-5, 3, 5, 6, 20, 21, 21, None, None]), ("no_rows", [])],
)
def test_pipeline_handles_edge_case_rows_and_empty_tables(spark, request, corpus, ids):
    result = corpus_pipeline.run(spark, request.getfixturevalue(f"{corpus}_dir"))
    assert_rows_equal(
        result.select("doc_id", "round_trips"), [(doc_id, True) for doc_id in ids]
    )
