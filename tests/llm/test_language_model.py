import cProfile
import pstats
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, run_sql
from tests.support import assert_rows_equal, read_rows
from wreckoner.llm import context_counts, context_mixing, queries, queries_sql
from wreckoner.llm.unigram import compute_unigram_scores


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return context_mixing.train_mixing_model(
        queries.read_table(spark, small_dir).where("doc_id >= 40")
    )


@pytest.fixture(scope="module")
def unseen(small_dir):
    return [
        doc["text"] for doc in read_rows(small_dir, "documents") if doc["doc_id"] < 40
    ]


def bits_per_byte(model, texts):
    sizes, bits, _, _ = model.read(pa.array(texts, pa.string()))
    return bits.sum() / sizes.sum()


def test_next_byte_probabilities_sum_to_one(model):
    history = np.full((256, 4), int.from_bytes(b"and the ", "little"), np.uint64)
    weights = np.repeat(model.weights[:, None], 256, axis=1)
    corrections = np.repeat(model.corrections[None], 256, axis=0)
    log_losses = model._step(
        history, model.spellings, model.spellings >= 0, weights, corrections
    )
    assert np.exp(-log_losses).sum() == pytest.approx(1, abs=1e-4)


def test_held_out_text_has_lower_bits_per_byte_than_shuffled_text(model, unseen):
    shuffled = ["".join(random.Random(1).sample(text, len(text))) for text in unseen]
    assert bits_per_byte(model, unseen) < 2.7 < 4 < bits_per_byte(model, shuffled)


def test_mixing_and_online_learning_reduce_bits_per_byte(model, unseen, monkeypatch):
    foreign_texts = ["Съешь же ещё этих мягких французских булок. " * 100]
    mixed_bpb = bits_per_byte(model, unseen)
    adapted_bpb = bits_per_byte(model, foreign_texts)
    monkeypatch.setattr(context_mixing, "MIXER_RATE", 0)
    monkeypatch.setattr(context_mixing, "REFINER_RATE", 0)
    assert adapted_bpb < 0.95 * bits_per_byte(model, foreign_texts)
    for one_hot in np.eye(len(model.orders), dtype=np.float32):
        weights = one_hot[:, None, None] * np.ones_like(model.weights)
        assert mixed_bpb < bits_per_byte(
            replace(model, weights=weights, corrections=0 * model.corrections), unseen
        )


def test_score_is_independent_of_other_texts_in_batch(model, unseen):
    texts = [*unseen, None, "", *unseen]
    unbatched = [model.read(pa.array([text], pa.string()))[1][0] for text in texts]
    assert model.read(pa.array(texts))[1] == pytest.approx(unbatched, rel=1e-5)


def test_unseen_contexts_do_not_collide_with_trained_contexts(spark, monkeypatch):
    docs = make_documents_df(spark, [(n, generate_text(n, 2_000)) for n in range(20)])
    model = context_mixing.train_mixing_model(docs)
    monkeypatch.setattr(context_mixing, "MIXER_RATE", 0)
    monkeypatch.setattr(context_mixing, "REFINER_RATE", 0)
    # None of these letters occur in the training data, so their order must not affect the score.
    letters = generate_text(1, 50, "qrstuvwxyz").replace(" ", "")
    forward_bits, reversed_bits = model.read(
        pa.array([f"zz{letters}", f"zz{letters[::-1]}"])
    )[1]
    assert forward_bits == pytest.approx(reversed_bits, rel=1e-5)


@pytest.mark.parametrize("common_slots", [0, 5_000])
def test_joined_and_broadcast_contexts_give_same_scores(
    spark, small_dir, model, unseen, common_slots, monkeypatch
):
    monkeypatch.setattr("wreckoner.llm.context_counts.BUCKET_BYTES", 20_000)
    train_docs = (
        queries.read_table(spark, small_dir).where("doc_id >= 40").repartition(3)
    )
    split_model = context_mixing.train_mixing_model(
        train_docs, common_slots=common_slots
    )
    assert len(split_model.common.slots) <= common_slots
    assert len(split_model.common.slots) + split_model.rare.rows.count() == len(
        model.common.slots
    )

    texts = [*unseen, None, "", "日本語"]
    scores = context_mixing.mixing_scores(
        make_documents_df(spark, enumerate(texts)), split_model
    )
    sizes, bits, _, _ = model.read(pa.array(texts))
    actual = [row.bits_per_byte for row in scores.orderBy("doc_id").collect()]
    assert actual == pytest.approx(bits / sizes, rel=1e-5)
    with pytest.raises(ValueError, match="joined"):
        split_model.read(pa.array(texts))


def test_unigram_scores_match_reference_sql(spark, corpus_dir):
    scores = queries.language_model_scores(spark, corpus_dir).toPandas()
    held_out = scores.doc_id[scores.held_out].tolist()
    expected = run_sql(corpus_dir, queries_sql.UNIGRAM_SCORES, held_out=held_out)
    unigram_scores = scores.drop(columns=["held_out", "score", "bits_per_byte"])
    assert_rows_equal(spark.createDataFrame(unigram_scores), expected)
    assert held_out and np.isfinite(scores.score).all() and (scores.score < 0).all()


def test_joined_and_broadcast_words_give_same_scores(spark, small_dir):
    docs = queries.read_table(spark, small_dir)
    scores = compute_unigram_scores(
        docs.union(docs.where("doc_id < 9")), col("doc_id") >= 30, common_words=50
    )
    expected = run_sql(small_dir, queries_sql.UNIGRAM_SCORES, held_out=list(range(30)))
    assert_rows_equal(scores.drop("_version"), expected)


def test_byte_codes_and_initial_state_are_fitted_on_all_texts(spark):
    texts = [generate_text(n, 4) + chr(0x100 + n) for n in range(5_000)]
    model = context_mixing.train_mixing_model(
        make_documents_df(spark, enumerate(texts)), warm_up_rounds=1
    )
    frequencies = np.bincount(list("".join(texts).encode()), minlength=256)
    seen_bytes = np.flatnonzero(frequencies)
    bytes_in_code_order = seen_bytes[
        np.argsort(model.spellings[seen_bytes].max(axis=1))
    ]
    assert (np.diff(frequencies[bytes_in_code_order]) <= 0).all()

    uniform_weights = np.full_like(model.weights, 1 / len(model.orders))
    cold_start_model = replace(
        model, weights=uniform_weights, corrections=0 * model.corrections
    )
    sizes, _, weights, corrections = cold_start_model.read(pa.array(texts))
    assert model.weights == pytest.approx(np.average(weights, 1, sizes), abs=1e-6)
    assert model.corrections == pytest.approx(
        np.average(corrections, 0, sizes), abs=1e-6
    )


def test_lookup_backs_off_only_when_longer_context_is_rare(spark, monkeypatch):
    texts = [generate_text(1, 50)] * 30 + [generate_text(2, 50)]
    docs = make_documents_df(spark, enumerate(texts))
    model = context_mixing.train_mixing_model(
        docs, common_slots=1_200, warm_up_rounds=0
    )
    texts = pa.array(texts)
    absent = model.common.absent
    lookups = []
    cells = np.concatenate(
        list(context_mixing._text_cells(texts, model.orders, model.spellings))
    )
    monkeypatch.setattr(
        model.common, "absent", lambda keys: lookups.extend(keys) or absent(keys)
    )
    rare = np.concatenate(list(context_mixing._rare_cells(texts, model)))
    assert sorted(rare) == sorted(cells[~np.isin(cells >> 4, model.common.slots)])
    assert 0 < len(rare) < len(lookups) < len(cells) / 2


def test_byte_stream_is_lowercased_and_whitespace_normalised():
    texts = [*EDGE_CASE_TEXTS, " \t\r\n", "\x0b A\x0c\x0cÉ \n b\x1c\xa0c ", "\x00 \x00"]
    data, starts, ends = context_mixing._to_stream(pa.array(texts))
    expected = [
        b" ".join((text or "").encode().lower().split()) + b"\xff" for text in texts
    ]
    assert [data[start:end].tobytes() for start, end in zip(starts, ends)] == expected


def test_embedded_terminator_byte_does_not_split_text(model):
    # These inputs deliberately contain invalid UTF-8.
    texts = pa.array([b"one \xff two", b"three", b"\xfe\xff"]).view(pa.string())
    unbatched = [model.read(texts[i : i + 1])[1][0] for i in range(len(texts))]
    assert model.read(texts)[1] == pytest.approx(unbatched, rel=1e-5)


@pytest.mark.parametrize("orders", [(3, 4, 6), (1,), (7, 2), (2, 8)])
def test_ngram_aggregation_matches_direct_cell_counts(
    model, unseen, orders, monkeypatch
):
    monkeypatch.setattr(context_mixing, "GRAMS_AT_ONCE", 1_000)
    monkeypatch.setattr(context_counts, "CELLS_AT_ONCE", 5_000)
    texts = pa.array([*unseen, *EDGE_CASE_TEXTS, *unseen[:5]])
    cells = np.concatenate(
        list(context_mixing._text_cells(texts, orders, model.spellings))
    )
    batches = [pa.record_batch({"text": texts})]
    partial_counts = context_mixing._count_cells(batches, orders, model.spellings)
    unique_cells, counts = context_counts.add_tallies(*partial_counts)
    assert dict(zip(unique_cells.tolist(), counts.tolist())) == Counter(cells.tolist())


def test_cache_avoids_repeated_context_lookups(model, monkeypatch):
    look_up, lookups = model.common.look_up, []
    monkeypatch.setattr(
        model.common, "look_up", lambda keys: lookups.extend(keys) or look_up(keys)
    )
    text = f"{generate_text(7, 50)} " * 100
    model.read(pa.array([text]))
    assert len(lookups) < len(text) / 5


def test_cache_eviction_does_not_change_scores(model, unseen, monkeypatch):
    monkeypatch.setattr(context_counts, "RECENT_BITS", 4)
    small_cache_model = replace(
        model, recent=context_counts.LogitCache(len(model.orders))
    )
    scores = [
        m.read(pa.array(unseen))[1].tolist() for m in (model, model, small_cache_model)
    ]
    monkeypatch.setattr(
        small_cache_model.recent,
        "look_up",
        lambda cells, fetch: fetch(range(len(cells))),
    )
    assert scores == [small_cache_model.read(pa.array(unseen))[1].tolist()] * 3


def test_lookup_cost_does_not_degrade_for_slots_in_one_bucket():
    rng = np.random.default_rng(1)
    node_logits = rng.integers(-127, 128, (2_000, 15), np.int8)

    def count_calls(varying_bits):
        slots = rng.integers(0, 1 << varying_bits, 2_500)
        table = context_counts.SlotLogits(slots[:2_000], node_logits)
        profile = cProfile.Profile()
        logits, missing = profile.runcall(table.look_up, slots << 4)
        assert (
            logits[:2_000, None].view(np.int8) == node_logits[:, [0, 1, 3, 7]]
        ).all()
        assert (
            missing.tolist() == list(range(2_000, 2_500)) and not logits[missing].any()
        )
        return pstats.Stats(profile).total_calls

    assert count_calls(context_counts.SLOT_BITS - 16) < 2 * count_calls(
        context_counts.SLOT_BITS
    )


def test_lookup_handles_duplicate_joined_cells():
    cells = np.random.default_rng(1).integers(0, 1 << 62, 1_001)
    logits = np.arange(1, 1_001, dtype=np.int32)
    table = context_counts.CellLogits(
        pa.table({"cells": [cells[1:]] * 2, "logits": [logits] * 2})
    )
    actual, missing = table.look_up(cells)
    assert (actual.tolist(), missing.tolist()) == (list(range(1_001)), [0])


def test_common_contexts_need_only_one_lookup_per_byte(spark, monkeypatch):
    text = generate_text(1, 500, "abcdefghijklmnopqrstuvwxyz0123456789")
    model = context_mixing.train_mixing_model(
        make_documents_df(spark, [(1, text)]), warm_up_rounds=0
    )
    absent, lookups = model.common.absent, []
    monkeypatch.setattr(
        model.common, "absent", lambda keys: lookups.extend(keys) or absent(keys)
    )
    assert not any(map(len, context_mixing._rare_cells(pa.array([text]), model)))
    assert len(lookups) == len(text) + 1


def test_long_text_chunks_are_predicted_in_batches(model, monkeypatch):
    texts = pa.array(
        [generate_text(1, 300), generate_text(2, 20_000), None, generate_text(3, 3_000)]
    )
    look_up, calls = model.recent.look_up, []
    monkeypatch.setattr(
        model.recent, "look_up", lambda *args: calls.append(1) or look_up(*args)
    )
    batched = model.read(texts)
    assert len(calls) < 10
    monkeypatch.setattr(context_mixing, "STRETCHES_AT_ONCE", 1)
    assert all(map(np.array_equal, batched, model.read(texts)))
