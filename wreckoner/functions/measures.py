"""Derived columns and null-safe aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    min_by,
    month,
    nullifzero,
    struct,
    to_date,
    trunc,
    when,
    year,
)

from wreckoner import labels
from wreckoner.schema import DAMAGE_COLUMNS, FACTOR_COLUMNS

MAX_AGE = 119


def casualties() -> Column:
    """Return a unit's injury count plus its death count, or null if either is null."""
    return col("tot_injry_cnt").cast("bigint") + col("death_cnt")


def damage_level() -> Column:
    """Return the higher of a unit's two damage levels (0-7), or null if neither is on the scale."""
    scale = lit(list(labels.DAMAGE_SCALE))
    position = greatest(*(array_position(scale, col(name)) for name in DAMAGE_COLUMNS))
    return (nullifzero(position) - 1).cast("int")


def contributing_factors(*excluded_labels: str) -> Column:
    """Return a unit's distinct contributing factors, omitting nulls and ``excluded_labels``."""
    return array_except(array(*FACTOR_COLUMNS), lit([*excluded_labels, None]))


def numeric_state() -> Column:
    """Return the licence state as an integer if it is a numeric code, otherwise null."""
    state = col("veh_lic_state_id")
    # Check the format first: try_cast would throw and catch an exception on nearly every row.
    return when(state.rlike(r"\A\s*[+-]?[0-9]+\s*\z"), state.try_cast("int"))


def report_delay() -> Column:
    """Return the wall-clock interval between a crash and its report."""
    return col("report_ts") - col("crash_ts")


def crash_month() -> Column:
    """Truncate the crash date to the first day of the month."""
    return trunc(to_date("crash_ts"), "month")


def month_number(timestamp: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return year(timestamp) * 12 + month(timestamp)


def age_band() -> Column:
    """Round a person's age down to a multiple of ten; null if outside 0 to ``MAX_AGE``."""
    age = col("prsn_age")
    return when(age.between(0, MAX_AGE), age - age % 10)


def sum_or_zero(value_col: Column | str) -> Column:
    """Sum the group's non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value_col), lit(0))


def sum_where(value_col: str, condition: Column | str) -> Column:
    """Sum ``value_col`` over the group's rows matching ``condition``, returning 0 if none match."""
    condition = col(condition) if isinstance(condition, str) else condition
    return sum_or_zero(when(condition, col(value_col)))


def most_frequent(label_col: str, weight_col: str) -> Column:
    """Return the label of the group's highest-weight row, breaking ties by smallest label."""
    return min_by(label_col, struct(-col(weight_col), label_col))


def any_row(condition: Column | str) -> Column:
    """True if any row in the group matches ``condition``."""
    return count_if(condition) > 0
