from collections import Counter, defaultdict
from itertools import combinations, pairwise

from tests import brute_force
from tests.support import assert_rows_equal, read_rows, run_sql
from wreckoner.plans import linkage
from wreckoner.plans.linkage_sql import USABLE_UNITS


def test_crashes_are_grouped_transitively_by_shared_vin(spark, data_dir):
    crash_ids = {unit["crash_id"] for unit in read_rows(data_dir, "units")} - {None}
    crashes_by_vin_sql = f"SELECT list(crash_id) FROM {USABLE_UNITS} WHERE crash_id NOT NULL GROUP BY vin"
    edges = [
        edge
        for (ids,) in run_sql(data_dir, crashes_by_vin_sql)
        for edge in pairwise(ids)
    ]
    components = brute_force.find_connected_components(crash_ids, edges)
    sizes = Counter(components.values())
    expected = [
        (crash_id, component_id, sizes[component_id])
        for crash_id, component_id in components.items()
    ]
    assert_rows_equal(linkage.linked_crash_groups(spark, data_dir), expected)


def test_spellings_are_grouped_transitively_by_edit_distance_one(spark, data_dir):
    charges = brute_force.distinct(read_rows(data_dir, "charges"))
    counts = Counter(
        filter(None, (brute_force.normalise_text(row["charge"]) for row in charges))
    )
    edges = [
        pair for pair in combinations(counts, 2) if brute_force.is_one_edit_apart(*pair)
    ]
    components = defaultdict(list)
    for spelling, component_id in brute_force.find_connected_components(
        counts, edges
    ).items():
        components[component_id].append(spelling)
    expected = [
        (spelling, counts[spelling], max(sorted(members), key=counts.get), len(members))
        for members in components.values()
        for spelling in members
    ]
    assert_rows_equal(linkage.charge_spelling_groups(spark, data_dir), expected)
