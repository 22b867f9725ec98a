import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_table, generate_text
from tests.support import sample_dir

# Names that collide with the operators' own columns.
CONFLICTING_COLUMNS = "row _doc _version found spans member label score size shard removed_lines ids count".split()
LEAKED_TEXT = generate_text(100, 30)


def write_corpus(output_dir, rows, benchmark_items=(), labels=()):
    docs = make_documents_table(rows)
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.array(["extra"] * len(docs), pa.string()))
    pq.write_table(docs, output_dir / "documents.parquet")
    for name, values, fields in [
        ("benchmark", benchmark_items, {"item_id": pa.int64(), "text": pa.string()}),
        ("labels", labels, {"doc_id": pa.int64(), "toxic": pa.int32()}),
    ]:
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in values], pa.schema(fields)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_texts_dir(tmp_path_factory):
    """Write a corpus of edge-case texts with unique, non-null ids."""
    lines = "a b\r\n\n \n \na b\r\na b\n<|> " + "one two\tthree\x0bFOUR five " * 9
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        lines,
        lines.upper(),
        "É é",
        "é É",
        generate_text(1, 3000),
    ]
    return write_corpus(tmp_path_factory.mktemp("odd_texts"), enumerate(texts))


@pytest.fixture(scope="session")
def odd_rows():
    """Return data with null and duplicate ids, duplicate rows, and nulls in all other columns."""
    duplicate_row = (20, generate_text(1, 60), "en", "web")
    return [
        *((doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        duplicate_row,
        duplicate_row,
        (21, generate_text(2, 60), "en", None),
        (21, generate_text(3, 60, "pqrstu"), "fr", "web"),
        (None, generate_text(4, 60), "en", "web"),
        (None, generate_text(5, 60), None, "web"),
        (None, None, None, None),
        (22, f"{generate_text(6, 40)} {LEAKED_TEXT}", "en", "web"),
        (-5, generate_text(7, 40_000), "en", "web"),
    ]


@pytest.fixture(scope="session")
def odd_rows_dir(tmp_path_factory, odd_rows):
    benchmark_items = [
        (1, LEAKED_TEXT),
        (1, LEAKED_TEXT),
        (None, LEAKED_TEXT),
        (2, None),
        (3, ""),
        (4, "x"),
    ]
    labels = [(20, 1), (20, 0), (21, 0), (22, None), (None, 1), (0, 1), (99, 1)]
    return write_corpus(
        tmp_path_factory.mktemp("odd_rows"), odd_rows, benchmark_items, labels
    )


@pytest.fixture(scope="session")
def no_rows_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no_rows"), [])


@pytest.fixture(params=["small", "odd_texts"])
def corpus_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
