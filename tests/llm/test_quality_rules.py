import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import make_documents_df, generate_text, run_sql
from tests.support import assert_rows_equal, read_rows
from wreckoner.llm import queries, queries_sql
from wreckoner.llm.quality_rules import evaluate_quality
from wreckoner.llm.quantile_sketch import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)


def test_merged_sketches_estimate_quantiles_within_error_bound(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 4000), np.zeros(1000))
    df = spark.createDataFrame(
        pd.DataFrame({"all": 0, "part": np.arange(5000) % 7, "value": values})
    )
    merged = merge_sketches(build_sketches(df, ["all", "part"], "value"), ["all"])
    assert_rows_equal(merged, build_sketches(df, ["all"], "value").collect())
    levels = {"low": 0.1, "middle": 0.5, "high": 0.99}
    exact = np.quantile(values, list(levels.values()), method="inverted_cdf")
    assert estimate_quantiles(merged, ["all"], levels).first()[2:] == pytest.approx(
        exact, rel=RELATIVE_ERROR
    )


def test_quality_thresholds_adapt_per_group(spark):
    def generate_table_text(seed):
        return generate_text(seed, 40).replace(" ", "| ")

    rows = [(n, generate_text(n, 40), "en", "news") for n in range(400)]
    rows += [(n, generate_table_text(n), "en", None) for n in range(400, 455)]
    rows += [(n, generate_table_text(n), None, f"site {n}") for n in range(455, 510)]
    rows += [
        (1000, generate_table_text(1), "en", "news"),
        (1001, generate_table_text(2), "en", "too small to judge alone"),
    ]
    rejected = evaluate_quality(make_documents_df(spark, rows)).where("NOT kept")
    assert_rows_equal(
        rejected.select("doc_id", "failed_rules"),
        [(n, ["symbol_share"]) for n in (1000, 1001)],
    )


def test_counts_match_reference_sql(spark, corpus_dir):
    counts = queries.quality_verdicts(spark, corpus_dir).drop("kept", "failed_rules")
    assert_rows_equal(counts, run_sql(corpus_dir, queries_sql.QUALITY_COUNTS))


def test_verdicts_agree_with_quality_labels(spark, typical_dir):
    verdicts = (
        queries.quality_verdicts(spark, typical_dir).where("NOT base_failed").toPandas()
    )
    pass_rates = (
        verdicts.merge(pd.DataFrame(read_rows(typical_dir, "labels")))
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05
