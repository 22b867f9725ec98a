"""Test every operator on null IDs, duplicate rows, column name collisions and empty tables."""

from collections import Counter

import pytest

from wreckoner.llm import queries
from wreckoner.session import map_concurrently

# Expected values per job for doc_id 0 (null text) and doc_id 20 (duplicate row).
EXPECTED = {
    queries.benchmark_contamination: (
        {"contaminated": False, "item_ids": []},
        {"score": 0.0},
    ),
    queries.document_languages: (
        {"lang_pred": "und", "score": 0.0},
        {"lang_pred": "en"},
    ),
    queries.repeated_span_digests: ({"n_words": 0, "n_removed": 0}, {"n_removed": 60}),
    queries.token_round_trips: ({"n_tokens": 0}, {}),
    queries.quality_verdicts: ({"base_failed": True, "kept": False}, {"kept": True}),
    queries.document_shards: ({"size": 1, "text_crc32": 0}, {"law": "bytes"}),
    queries.language_model_scores: ({"n_tokens": 1, "n_known": 1}, {"n_tokens": 61}),
    queries.near_duplicate_groups: (
        {"n_shingles": 0, "component_id": 0},
        {"component_id": 20},
    ),
    queries.toxicity_scores: ({}, {}),
    queries.deduplicated_lines: ({"n_lines": 0, "text": None}, {"n_removed": 0}),
}
NULLABLE_COLUMNS = {"doc_id", "component_id", "grown_shard", "text"}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_every_row_gets_a_defined_result(
    spark, odd_rows, odd_rows_dir, no_rows_dir, job
):
    rows, empty_result = map_concurrently(
        spark,
        lambda data_dir: job(spark, data_dir).collect(),
        [odd_rows_dir, no_rows_dir],
    )
    assert empty_result == []
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in odd_rows)
    for row in rows:
        values = row.asDict()
        assert {
            name for name, value in values.items() if value is None or value != value
        } <= NULLABLE_COLUMNS
        expected = dict(zip((0, 20), EXPECTED[job])).get(row.doc_id, {})
        assert expected == {name: values[name] for name in expected}
