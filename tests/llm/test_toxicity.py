import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df, generate_text
from tests.support import read_rows, sample_dir
from wreckoner.llm import queries
from wreckoner.llm.label_model import fit_label_model
from wreckoner.llm.toxicity import train_toxicity
from wreckoner.llm.toxicity_voters import PATTERNS, LabelingFunctions, build_lexicon


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    toxic = rng.random(40_000) < 0.2
    rates = np.where(
        toxic[:, None], [0.8, 0.7, 0.6, 0.9, 0.5], [0.02, 0.05, 0.01, 0.1, 0.15]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.02)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [toxic[fired == 1].mean() for fired in votes.T], abs=0.04
    )
    assert model.correlations[4, 5] > 0.8 > 0.1 > abs(model.correlations[0, 1])
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.5


def test_labeling_functions_match_whole_words_and_patterns():
    labeling_functions = LabelingFunctions(
        {"rude": build_lexicon("idiot")}, {"dismissal": PATTERNS["dismissal"]}
    )
    # Synthetic offensive text for this test.
    texts = pa.array(["You IDIOT!", "idiotype", "oh, Shut up", "shut up, idiot", None])
    assert labeling_functions.votes(texts).to_pylist() == [1, 0, 2, 3, 0]


def test_classifier_learns_toxic_word_missing_from_lexicons(spark):
    # Synthetic abusive text: "zorgle" is an invented slur that co-occurs with known ones.
    known_insults = [
        "idiot scum",
        "moron vermin",
        "jerk filth",
        "cretin bastard",
        "imbecile bullshit",
    ]
    texts = [
        f"{generate_text(n, 30)} {'' if n % 6 else 'zorgle ' + known_insults[n % 5]}"
        for n in range(300)
    ]
    empty_labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = train_toxicity(make_documents_df(spark, enumerate(texts)), empty_labels)
    toxic_score, clean_score = model.scores(
        pa.array([f"{generate_text(-1, 9_000, 'klm')} Zorgle", generate_text(999, 30)])
    ).to_pylist()
    assert toxic_score > 0.5 > 0.1 > clean_score


def test_detects_held_out_toxic_documents(spark):
    # The smaller samples hold out no more than six toxic documents, too few to measure recall.
    data_dir = sample_dir("sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).where("held_out").toPandas()
    labelled = scored.merge(pd.DataFrame(read_rows(data_dir, "labels")))
    positive_rates = labelled.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.02
