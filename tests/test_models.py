"""Validate models against their defining equations or on held-out records."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    read_rows,
    collect_rows,
    run_sql,
    sample_dir,
    make_crash_tables,
    write_data_dir,
)
from wreckoner.labels import UNKNOWN_BODY_STYLES
from wreckoner.models import (
    anomalies,
    body_styles,
    fatality_odds,
    hotspots,
    injury_risk,
    nowcast,
    offence_families,
    protection,
    zip_profiles,
)
from wreckoner.plans.analyses_sql import (
    DISTINCT_PERSONS,
    DISTINCT_UNITS,
    INVOLVES_ALCOHOL,
)
from wreckoner.plans.linkage_sql import USABLE_UNITS
from wreckoner.sources.tables import CrashTables, open_tables

INVOLVES_SPEED = INVOLVES_ALCOHOL.replace("ALCOHOL", "SPEED")
PERSON_UNIT_JOIN = (
    f"{DISTINCT_PERSONS} p JOIN {DISTINCT_UNITS} USING (crash_id, unit_nbr)"
)


def mode(values):
    counts = Counter(values)
    return max(sorted(counts), key=counts.get, default=None)


# Fatality odds


def test_odds_ratios_minimise_penalised_loss(spark, data_dir):
    terms = {
        "alcohol": INVOLVES_ALCOHOL,
        "speed": INVOLVES_SPEED,
        "unbelted": "prsn_rest_id = 'NONE'",
        "no_airbag": "prsn_airbag_id = 'NOT DEPLOYED'",
        "male": "prsn_gndr_id = 'MALE'",
        "two_wheeler": "veh_body_styl_id IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')",
        "intercept": "true",
    }
    drivers = run_sql(
        data_dir,
        f"""SELECT p.death_cnt = 1, {", ".join(f"({expr}) IS TRUE" for expr in terms.values())}
            FROM {PERSON_UNIT_JOIN} WHERE prsn_type_id LIKE '%DRIVER%' AND p.death_cnt IS NOT NULL""",
    )
    result = fatality_odds.fatality_odds_ratios(spark, data_dir)
    fitted = {row.term: row for row in result.collect()}
    assert fitted.keys() == (terms.keys() if drivers else set())
    if drivers:
        labels = np.array(drivers, float)[:, 0]
        features = np.array(drivers, float)[:, 1:]
        coefficients = np.log([fitted[term].odds_ratio for term in terms])
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (probabilities - labels) + [*coefficients[:-1], 0]
        assert np.abs(gradient).max() < 1e-8
        assert [fitted[term].drivers for term in terms] == features.sum(axis=0).tolist()


def test_odds_ratios_are_empty_for_single_class_input(spark):
    key = {"crash_id": 1, "unit_nbr": 1}
    persons = [{**key, "prsn_type_id": "DRIVER", "death_cnt": 1}]
    tables = make_crash_tables(spark, units=[key], primary_person=persons)
    assert_rows_equal(fatality_odds.fit_fatality_odds(tables), [])


# Protection ratings


def read_pairwise_comparisons(data_dir):
    units_by_crash = defaultdict(list)
    for unit in brute_force.distinct(read_rows(data_dir, "units")):
        counts = (unit["tot_injry_cnt"], unit["death_cnt"])
        is_valid = None not in counts and unit["veh_make_id"] not in (
            None,
            "NA",
            "UNKNOWN",
        )
        units_by_crash[unit["crash_id"]].append(
            is_valid and (sum(counts), unit["veh_make_id"])
        )
    for crash_id, crash_units in units_by_crash.items():
        if crash_id is not None and len(crash_units) == 2 and all(crash_units):
            (winner_casualties, winner), (loser_casualties, loser) = sorted(crash_units)
            if winner_casualties == 0 < loser_casualties and winner != loser:
                yield winner, loser


def assert_ratings_solve_the_bradley_terry_equations(spark, data_dir):
    comparisons_by_make = defaultdict(list)
    for comparison in read_pairwise_comparisons(data_dir):
        for make in comparison:
            comparisons_by_make[make].append(comparison)
    makes = protection.make_protection_ratings(spark, data_dir).collect()
    ratings = {make.veh_make_id: make.rating for make in makes}
    assert ratings.keys() == comparisons_by_make.keys()
    for make, num_comparisons, wins, rating in makes:
        pairs = comparisons_by_make[make]
        assert (num_comparisons, wins) == (
            len(pairs),
            sum(winner == make for winner, _ in pairs),
        )
        expected_wins = sum(
            rating / (ratings[winner] + ratings[loser]) for winner, loser in pairs
        )
        assert wins + 1 == pytest.approx(
            expected_wins + 2 * rating / (rating + 1), rel=1e-10
        )


def test_ratings_solve_bradley_terry_equations(spark, data_dir):
    assert_ratings_solve_the_bradley_terry_equations(spark, data_dir)


def test_ratings_converge_with_high_cardinality_makes(spark, tmp_path):
    rng = random.Random(1)
    comparisons = [
        sorted([n % 1500, int(1500 * rng.random() ** 3)]) for n in range(6000)
    ]
    comparisons += [rng.sample(range(1500), 2) for _ in range(6000)]
    units = [
        {
            "crash_id": crash_id,
            "veh_make_id": f"MAKE {make}",
            "tot_injry_cnt": injuries,
            "death_cnt": 0,
        }
        for crash_id, comparison in enumerate(comparisons)
        for injuries, make in enumerate(comparison)
    ]
    assert_ratings_solve_the_bradley_terry_equations(
        spark, write_data_dir(tmp_path, units=units)
    )


# Injury risk


def roc_auc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_risk_outperforms_damage_baseline_on_holdout(spark, data_dir, typical_dir):
    columns = ["crash_id", "unit_nbr", "hurt", "held_out"]
    units = run_sql(
        data_dir,
        """SELECT crash_id, unit_nbr, bool_or(tot_injry_cnt > 0 OR death_cnt > 0) IS TRUE,
                  (year(min(crash_ts)) >= 2023) IS TRUE,
                  coalesce(max(TRY_CAST(
                      regexp_extract(veh_dmag_scl_1_id, '^DAMAGED ([0-9])', 1) AS INTEGER)), 0)
           FROM units WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL GROUP BY 1, 2""",
    )
    result = injury_risk.injury_risk_scores(spark, data_dir)
    assert_rows_equal(result.select(columns), (unit[:4] for unit in units))
    scores = result.toPandas()
    assert scores.risk.between(0, 1).all()
    if data_dir == typical_dir:
        holdout = scores.merge(pd.DataFrame(units, columns=[*columns, "damage"])).query(
            "held_out"
        )
        baseline = roc_auc(holdout.damage, holdout.hurt)
        assert roc_auc(holdout.risk, holdout.hurt) > baseline + 0.02
        assert holdout.risk.mean() == pytest.approx(holdout.hurt.mean(), abs=0.03)


def test_risk_has_no_leakage_from_holdout_labels_or_excluded_columns(
    spark, awkward_dir
):
    def compute_risks(units, persons):
        scored = injury_risk.score_injury_risk(
            CrashTables.of(units=units, primary_person=persons)
        )
        return {
            (row.crash_id, row.unit_nbr, row.held_out): row.risk
            for row in scored.collect()
        }

    tables = open_tables(spark, awkward_dir)
    original = compute_risks(tables.units, tables.persons)
    holdout_keys = [
        f"{crash_id}/{unit_nbr}"
        for crash_id, unit_nbr, held_out in original
        if held_out
    ]
    is_holdout = concat_ws("/", "crash_id", "unit_nbr").isin(holdout_keys)
    units = tables.units.withColumn(
        "death_cnt", when(is_holdout, 9).otherwise(col("death_cnt"))
    )
    persons = tables.persons.drop("prsn_ethnicity_id", "prsn_injry_sev_id", "death_cnt")
    assert holdout_keys and compute_risks(units, persons) == pytest.approx(
        original, abs=1e-6
    )


def test_risk_uses_rare_makes_at_high_cardinality(spark):
    units = [
        {
            "crash_id": make,
            "unit_nbr": n,
            "veh_make_id": f"MAKE {make}",
            "death_cnt": make % 2,
        }
        for make in range(700)
        for n in range(50 - make // 35)
    ]
    risks = injury_risk.score_injury_risk(
        make_crash_tables(spark, units=units)
    ).toPandas()
    assert risks.risk[risks.hurt].min() > 0.7 and risks.risk[~risks.hurt].max() < 0.3


def test_risk_scoring_works_in_session_with_observed_metrics(spark):
    spark.range(3).observe(Observation(), F.count("*")).collect()
    units = [
        {
            "crash_id": n,
            "unit_nbr": 1,
            "veh_make_id": "AB"[n % 2],
            "tot_injry_cnt": n % 2,
        }
        for n in range(40)
    ]
    scores = injury_risk.score_injury_risk(make_crash_tables(spark, units=units))
    assert_rows_equal(
        scores.selectExpr("crash_id", "risk > 0.5"),
        [(n, n % 2 == 1) for n in range(40)],
    )


def test_risk_is_zero_without_positive_labels(spark):
    tables = make_crash_tables(spark, units=[{"crash_id": 1, "unit_nbr": 1}])
    assert_rows_equal(
        injury_risk.score_injury_risk(tables), [(1, 1, False, False, 0.0)]
    )


# Body styles


def test_body_style_imputation_outperforms_vin_prefix_baseline(
    spark, data_dir, typical_dir
):
    styles_sql = f"SELECT vin, list(veh_body_styl_id) FROM (SELECT DISTINCT * FROM {USABLE_UNITS})"
    style_by_vin = {
        vin: mode(
            style for style in styles if style not in (None, *UNKNOWN_BODY_STYLES)
        )
        for vin, styles in run_sql(data_dir, f"{styles_sql} GROUP BY vin")
    }
    result = body_styles.body_style_imputation(spark, data_dir)
    expected = [(vin, style, vin[-1] in "01234") for vin, style in style_by_vin.items()]
    assert_rows_equal(result.drop("predicted_style"), expected)
    training = {
        vin: style for vin, style, held_out in expected if style and not held_out
    }
    predicted = dict(collect_rows(result.select("vin", "predicted_style")))
    assert set(predicted.values()) <= set(training.values())
    if data_dir == typical_dir:
        prefix_modes = pd.Series(training).groupby(lambda vin: vin[:4]).agg(mode)
        global_mode = mode(training.values())
        holdout = [
            (vin, style) for vin, style, held_out in expected if style and held_out
        ]
        baseline = np.mean(
            [prefix_modes.get(vin[:4], global_mode) == style for vin, style in holdout]
        )
        assert (
            np.mean([predicted[vin] == style for vin, style in holdout])
            > baseline + 0.05
        )


@pytest.mark.parametrize(("last", "predicted"), [("9", "BUS"), ("2", None)])
def test_holdout_vehicles_are_excluded_from_training(spark, last, predicted):
    styles = {"A" * 16 + "0": "VAN", "A" * 16 + "1": "VAN", "B" * 16 + last: "BUS"}
    units = [{"vin": vin, "veh_body_styl_id": style} for vin, style in styles.items()]
    result = body_styles.predict_body_styles(make_crash_tables(spark, units=units))
    assert_rows_equal(result.select("predicted_style"), [(predicted,)] * 3)


# ZIP profiles


def test_zip_features_match_sql_and_clusters_are_compact(spark, data_dir):
    predicates = (INVOLVES_ALCOHOL, INVOLVES_SPEED, "veh_hnr_fl = 'Y'")
    predicates += ("fin_resp_type_id LIKE '%INSURANCE%'",)
    share_exprs = ", ".join(
        f"count(*) FILTER ({expr}) / count(*)" for expr in predicates
    )
    expected_sql = f"""SELECT drvr_zip, count(*), {share_exprs} FROM {PERSON_UNIT_JOIN}
                WHERE drvr_zip IS NOT NULL GROUP BY 1 HAVING count(*) >= 20"""
    result = zip_profiles.zip_risk_clusters(spark, data_dir)
    assert_rows_equal(result.drop("cluster_id"), run_sql(data_dir, expected_sql))
    zips = result.toPandas()
    if len(zips):
        assert set(zips.cluster_id) == {0, 1, 2, 3}
        points = zips[list(zip_profiles.SHARES)]
        centroids = points.groupby(zips.cluster_id).mean().to_numpy()
        sq_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[zips.index, zips.cluster_id]
        assert (
            assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12
        ).mean() >= 0.98
        assert (
            assigned_sq_distances.sum()
            <= 0.7 * ((points - points.mean()) ** 2).to_numpy().sum()
        )


@pytest.mark.parametrize("different", [1, 3, 4])
def test_up_to_k_distinct_points_get_separate_clusters(spark, different):
    share = when(col("id") < different, F.pow(0.01, col("id"))).otherwise(1.0)
    zips = spark.range(200).withColumns({name: share for name in zip_profiles.SHARES})
    clusters = zip_profiles.cluster_zips(zips).select("cluster_id").distinct()
    assert_rows_equal(clusters, zip(range(different)))


# Alcohol hotspots


def test_smoothed_shares_lie_between_raw_and_pooled_shares(spark, data_dir):
    zips = hotspots.alcohol_zip_hotspots(spark, data_dir).toPandas()
    pooled_share = zips.alcohol_crashes.sum() / max(zips.crashes.sum(), 1)
    lift = zips.smoothed_share - pooled_share
    assert (lift * (zips.share - zips.smoothed_share) >= -1e-12).all()
    assert np.allclose(zips.excess_crashes, lift * zips.crashes)


def test_smoothed_shares_have_lower_mse_than_raw_or_pooled_shares(spark):
    rng = np.random.default_rng(1)
    true_shares = rng.beta(2, 18, 2000)
    crashes = rng.integers(1, 60, 2000)
    zips = pd.DataFrame({"true_share": true_shares, "crashes": crashes})
    zips["alcohol_crashes"] = rng.binomial(crashes, true_shares)
    zips["share"] = zips.alcohol_crashes / crashes
    zips = hotspots.smooth_alcohol_shares(spark.createDataFrame(zips)).toPandas()
    smoothed_mse, raw_mse, pooled_mse = (
        ((estimate - zips.true_share) ** 2).mean()
        for estimate in (zips.smoothed_share, zips.share, zips.share.mean())
    )
    assert smoothed_mse < 0.6 * min(raw_mse, pooled_mse)


# Late-report nowcast


@pytest.mark.parametrize("as_of", [None, date(2022, 2, 14)])
def test_nowcast_matches_chain_ladder_estimate(spark, data_dir, as_of):
    def month_index(ts):
        return ts.year * 12 + ts.month

    triangle = Counter(
        (
            month_index(unit["crash_ts"]),
            max(month_index(unit["report_ts"]) - month_index(unit["crash_ts"]), 0),
        )
        for unit in brute_force.distinct(read_rows(data_dir, "units"))
        if unit["crash_ts"] and unit["report_ts"]
    )
    cutoff_month = (
        month_index(as_of)
        if as_of
        else max((month for month, _ in triangle), default=0)
    )
    result = nowcast.nowcast_units(open_tables(spark, data_dir), as_of).collect()
    estimates = {month_index(row.crash_month): row.expected_units for row in result}
    assert estimates == pytest.approx(brute_force.chain_ladder(triangle, cutoff_month))


def test_nowcast_predicts_late_arriving_reports(spark, typical_dir):
    months = nowcast.late_report_nowcast(spark, typical_dir).toPandas()
    predicted_late_units = (months.expected_units - months.reported_units).sum()
    assert predicted_late_units == pytest.approx(months.later_units.sum(), rel=0.25)


@pytest.mark.parametrize("reported", [datetime(2023, 6, 1), datetime(2032, 6, 2)])
def test_nowcast_ignores_single_far_future_row(spark, typical_dir, reported):
    units = read_rows(typical_dir, "units")
    misdated = {"crash_ts": datetime(2032, 6, 1), "report_ts": reported}
    assert_rows_equal(
        nowcast.nowcast_units(make_crash_tables(spark, units=[*units, misdated])),
        nowcast.nowcast_units(make_crash_tables(spark, units=units)).collect(),
    )


# Offence families


def test_charge_topics_have_one_row_per_spelling(spark, data_dir):
    charges = brute_force.distinct(read_rows(data_dir, "charges"))
    counts = Counter(
        filter(None, (brute_force.normalise_text(row["charge"]) for row in charges))
    )
    result = offence_families.charge_topics(spark, data_dir)
    assert_rows_equal(result.select("spelling", "charge_rows"), counts.items())


def test_speeding_family_includes_synonyms_and_typos(spark):
    speeding = (
        ["SPEEDING"] * 40 + ["TOO FAST FOR BEND"] * 5 + ["SPEDING", "TOO FSAT FOR BEND"]
    )
    for limit in (30, 50, 70):
        speeding += [
            f"SPEEDING 99 IN {limit} ZONE",
            f"TOO FAST FOR BEND 80 IN {limit} ZONE",
        ]
    speeding += [
        "SPEEDING (RULE §1)",
        "SPEEDING (RULE §2)",
        "LANE " * 3000 + "SPEEDING",
    ]
    tailgating = ["KEPT TOO SHORT A GAP"] * 9 + ["KEPT TOO SHORT A GAP (RULE §1)"] * 3
    charges = [
        {"crash_id": crash_id, "charge": charge}
        for crash_id, charge in enumerate([*speeding, *tailgating, "UNHEARD OF", "?!"])
    ]
    families = offence_families.find_offence_families(
        make_crash_tables(spark, charges=charges)
    )
    assert_rows_equal(
        families.drop("charge_rows"),
        [
            *((spelling, 1, "SPEEDING", True) for spelling in set(speeding)),
            *(
                (spelling, 2, "KEPT TOO SHORT A GAP", False)
                for spelling in set(tailgating)
            ),
            ("UNHEARD OF", None, None, False),
            ("?!", None, None, False),
        ],
    )


def test_charge_text_comparison_avoids_broadcast(spark, monkeypatch):
    plans = []
    with_component = offence_families.with_component

    def capture_plan(nodes, node, edges, **options):
        plans.append(get_executed_plan(edges))
        return with_component(nodes, node, edges, **options)

    monkeypatch.setattr(offence_families, "with_component", capture_plan)
    texts = ["RAN RED LIGHT"] * 5 + ["RAN RED LIGHT TWICE"]
    charges = [{"crash_id": n, "charge": text} for n, text in enumerate(texts)]
    families = offence_families.find_offence_families(
        make_crash_tables(spark, charges=charges)
    )
    assert_rows_equal(
        families.select("charge_rows", "topic"), [(5, texts[0]), (1, texts[0])]
    )
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_speeding_family_has_high_recall_and_precision(spark, typical_dir):
    charges = offence_families.charge_topics(spark, typical_dir).toPandas()
    is_speeding = charges.spelling.str.contains(
        "SPEED|SPD |TOO FAST|IN CHECK|WET ROAD|ROAD CREW| ZONE"
    )
    is_synonym = is_speeding & ~charges.spelling.str.contains("SPEED")
    assert (
        np.average(
            charges.speeding[is_synonym], weights=charges.charge_rows[is_synonym]
        )
        > 0.95
    )
    predicted = charges.speeding
    assert (
        np.average(is_speeding[predicted], weights=charges.charge_rows[predicted])
        > 0.95
    )


def test_classifies_misleading_rare_parenthesised_and_placeholder_charges(spark):
    # Synthetic charges mapped to their row counts.
    synthetic = {
        "HANDHELD PHONE IN USE IN 30 ZONE": 60,
        "PARKED ON WET ROAD": 40,
        "HORN MISUSE": 10,
        "SEE NOTE (SPEEDING)": 3,
    }
    charges = read_rows(sample_dir("sf0.1"), "charges")
    charges += [
        {"crash_id": -n, "charge": text}
        for text, count in synthetic.items()
        for n in range(count)
    ]
    families = offence_families.find_offence_families(
        make_crash_tables(spark, charges=charges)
    )
    actual = {row.spelling: (row.topic, row.speeding) for row in families.collect()}
    assert actual["HANDHELD PHONE IN USE IN 30 ZONE"] == (
        "HANDHELD PHONE IN USE",
        False,
    )
    assert actual["PARKED ON WET ROAD"] == ("PARKED ON WET ROAD", False)
    assert actual["HORN MISUSE"] == ("HORN MISUSE", False)
    assert (
        actual["SEE NOTE (SPEEDING)"]
        == actual["TOO FAST FOR BEND"]
        == (
            actual["SPEEDING"][0],
            True,
        )
    )
    assert actual["NONE"] == actual["PENDING"] == (None, False)
    assert 25 <= len(set(actual.values())) <= 40


# Anomaly detection


def test_every_unit_record_is_scored_once(spark, data_dir):
    scored = anomalies.unusual_unit_records(spark, data_dir)
    expected_sql = f"SELECT crash_id, unit_nbr, vin, report_ts FROM {DISTINCT_UNITS}"
    assert_rows_equal(scored.drop("score", "reason"), run_sql(data_dir, expected_sql))
    assert all(
        row.score >= 0 and (row.score > 0) == bool(row.reason)
        for row in scored.collect()
    )


def test_injected_anomalies_rank_high_and_rare_values_score_zero(spark, typical_dir):
    units = read_rows(typical_dir, "units")
    persons = read_rows(typical_dir, "primary_person")
    # Synthetic records: fatal crashes involving undamaged motorcycles, and a rare make.
    anomaly = {
        "veh_body_styl_id": "MOTORCYCLE",
        "veh_dmag_scl_1_id": "NO DAMAGE",
        "death_cnt": 1,
    }
    uninjured = [row for row in persons if row["prsn_injry_sev_id"] == "UNHURT"]
    belted = [row for row in uninjured if row["prsn_rest_id"] == "BELTED"]
    for unit_nbr, person in enumerate(random.Random(1).sample(belted, 10)):
        units.append({"crash_id": -1, "unit_nbr": unit_nbr, **anomaly})
        persons.append({**person, "crash_id": -1, "unit_nbr": unit_nbr})
    units.append(
        {"crash_id": -2, "veh_make_id": "ONE OF A KIND", "veh_body_styl_id": "PICKUP"}
    )
    scored = anomalies.score_records(
        make_crash_tables(spark, units=units, primary_person=persons)
    )
    ranked = sorted(scored.collect(), key=lambda row: -row.score)
    assert sum(row.crash_id == -1 for row in ranked[:20]) == 10
    assert [row.score for row in ranked if row.crash_id == -2] == [0]


def test_detects_inconsistency_in_any_person_row_of_a_unit(spark, typical_dir):
    # Synthetic records: three units with no casualties and consistent or inconsistent person rows.
    unit = {"crash_id": -1, "tot_injry_cnt": 0, "death_cnt": 0}
    uninjured = {
        "prsn_type_id": "DRIVER",
        "prsn_injry_sev_id": "UNHURT",
        "death_cnt": 0,
    }
    killed = {"prsn_type_id": "OCCUPANT", "prsn_injry_sev_id": "KILLED", "death_cnt": 0}
    units = read_rows(typical_dir, "units") + [
        {**unit, "unit_nbr": n} for n in (1, 2, 3)
    ]
    persons = read_rows(typical_dir, "primary_person") + [
        {"crash_id": -1, "unit_nbr": unit_nbr, **person}
        for unit_nbr, person in [
            (1, uninjured),
            (2, uninjured),
            (2, killed),
            (3, killed),
        ]
    ]
    scored = anomalies.score_records(
        make_crash_tables(spark, units=units, primary_person=persons)
    )
    consistent, mixed, inconsistent = sorted(scored.where("crash_id = -1").collect())
    assert mixed.score == inconsistent.score > consistent.score + 5
    assert "severity=KILLED" in mixed.reason
