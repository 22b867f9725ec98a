import random
import zlib
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_rows_equal, read_rows
from wreckoner.llm import queries
from wreckoner.llm.sharding import assign_shards, build_shared_line_links, write_shards

LINK_SCHEMA = "a bigint, b bigint, weight bigint"


def assert_balanced_and_contiguous(shards, n_shards, tolerance):
    assert sorted(set(shards.shard)) == list(range(n_shards))
    for _, rows in shards.groupby("shard"):
        assert sorted(rows.slot) == list(range(len(rows)))
        assert rows["size"].sum() == pytest.approx(
            shards["size"].sum() / n_shards, rel=tolerance
        )


def test_shards_are_balanced_and_duplicates_are_colocated(spark, typical_dir):
    docs = pd.DataFrame(read_rows(typical_dir, "documents"))
    shards = (
        queries.document_shards(spark, typical_dir)
        .toPandas()
        .merge(docs, validate="1:1")
    )
    assert len(shards) == len(docs)
    assert_balanced_and_contiguous(shards, 8, 0.03)
    assert (shards.groupby("text").shard.nunique() == 1).all()
    assert list(shards["size"]) == [len(text.encode()) + 1 for text in shards.text]
    assert list(shards.text_crc32) == [
        zlib.crc32(text.encode()) for text in shards.text
    ]


def test_label_propagation_keeps_edge_cut_low_and_avoids_hub_skew(spark):
    rng = random.Random(1)
    cluster_links = [
        (n, n - n % 8 + rng.randrange(8), 1) for n in range(1600) for _ in range(3)
    ]
    hub_links = [(n, 1600, 1) for n in range(1601, 2800)]
    docs = make_documents_df(spark, [(n, f"text {n:05d}") for n in range(4000)])
    shards = assign_shards(
        docs, spark.createDataFrame(cluster_links + hub_links, LINK_SCHEMA), 4
    ).toPandas()
    assert_balanced_and_contiguous(shards, 4, 0.035)
    assert shards.groupby("shard").size().max() <= 1010
    shard_by_doc = dict(zip(shards.doc_id, shards.shard))
    assert sum(
        shard_by_doc[a] != shard_by_doc[b] for a, b, _ in cluster_links
    ) < 0.2 * len(cluster_links)


def test_oversized_duplicate_group_is_split_across_shards(spark):
    docs = make_documents_df(
        spark, [(n, "flood" if n % 3 == 0 else f"{n:05d}") for n in range(6000)]
    )
    assert_balanced_and_contiguous(
        assign_shards(docs, spark.createDataFrame([], LINK_SCHEMA), 8).toPandas(),
        8,
        0.02,
    )


def test_shared_line_links_only_to_first_document_containing_it(spark):
    line_a = generate_text(1, 40)
    line_b = generate_text(2, 40)
    texts = [
        f"{line_a}\n{line_b}",
        f"{line_b}\nshort\n{line_a}",
        f"short\n{line_a}",
        "short",
        None,
    ]
    assert_rows_equal(
        build_shared_line_links(make_documents_df(spark, enumerate(texts))),
        [(1, 0, 2), (2, 0, 1)],
    )


def test_written_shards_contain_every_row_in_slot_order(spark, odd_rows, tmp_path):
    docs = make_documents_df(spark, odd_rows)
    assignment = assign_shards(docs, spark.createDataFrame([], LINK_SCHEMA), 2)
    write_shards(docs, assignment, str(tmp_path / "shards"))
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={n}").to_pydict() for n in range(2)
    ]
    assert all(shard["slot"] == list(range(len(shard["slot"]))) for shard in shards)
    written = Counter(
        row for shard in shards for row in zip(shard["doc_id"], shard["text"])
    )
    assert written == Counter(row[:2] for row in odd_rows)
