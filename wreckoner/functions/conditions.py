"""Filter predicates. A null input evaluates to null, so a filter drops the row."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col

from wreckoner import labels
from wreckoner.schema import DAMAGE_COLUMNS, FACTOR_COLUMNS

VIN_LENGTH = 17


def any_column(columns: Iterable[str], predicate: Callable[[Column], Column]) -> Column:
    """True if ``predicate`` holds for any of the columns, even when the others are null."""
    return reduce(or_, (predicate(col(name)) for name in columns))


# Persons


def is_male() -> Column:
    return col("prsn_gndr_id") == labels.MALE


def is_female() -> Column:
    return col("prsn_gndr_id") == labels.FEMALE


def is_driver() -> Column:
    return col("prsn_type_id").contains(labels.DRIVER)


def was_killed() -> Column:
    """True if the person's death count is exactly 1; higher values are data entry errors."""
    return col("death_cnt") == 1


def airbag_not_deployed() -> Column:
    return col("prsn_airbag_id") == labels.AIRBAG_NOT_DEPLOYED


def is_unbelted() -> Column:
    return col("prsn_rest_id") == labels.NONE


def has_licence_class() -> Column:
    """True if the person is licensed, based on the class of vehicle they may drive."""
    return col("drvr_lic_cls_id").contains(labels.LICENCE_CLASS)


def has_driving_licence() -> Column:
    """True if the person is licensed, based on the type of document they presented."""
    return col("drvr_lic_type_id").isin(*labels.DRIVING_LICENCES)


def has_known_ethnicity() -> Column:
    return ~col("prsn_ethnicity_id").isin(*labels.UNKNOWN_LABELS)


# Units


def is_car() -> Column:
    """True if the body style contains CAR. This also matches cargo vans."""
    return col("veh_body_styl_id").contains(labels.CAR)


def is_two_wheeler() -> Column:
    return col("veh_body_styl_id").isin(*labels.TWO_WHEELERS)


def has_known_body_style() -> Column:
    return ~col("veh_body_styl_id").isin(*labels.UNKNOWN_BODY_STYLES)


def has_known_make() -> Column:
    return ~col("veh_make_id").isin(*labels.UNKNOWN_LABELS)


def has_colour() -> Column:
    return col("veh_color_id") != labels.NA


def has_usable_vin() -> Column:
    """True if the VIN is 17 uppercase letters or digits and not the all-zero placeholder."""
    vin = col("vin")
    return vin.rlike(rf"\A[A-Z0-9]{{{VIN_LENGTH}}}\z") & (vin != "0" * VIN_LENGTH)


def is_hit_and_run() -> Column:
    return col("veh_hnr_fl") == labels.YES


def involves_alcohol() -> Column:
    return any_column(FACTOR_COLUMNS, lambda factor: factor.contains(labels.ALCOHOL))


def involves_speed() -> Column:
    return any_column(FACTOR_COLUMNS, lambda factor: factor.contains(labels.SPEED))


def is_insured() -> Column:
    return col("fin_resp_type_id").contains(labels.INSURANCE)


def is_damaged(min_level: int) -> Column:
    """True if either damage rating is at least ``min_level`` on the damage scale."""
    return any_column(
        DAMAGE_COLUMNS, lambda rating: rating.isin(*labels.DAMAGE_SCALE[min_level:])
    )


def has_injuries() -> Column:
    return col("tot_injry_cnt") > 0


def has_deaths() -> Column:
    return col("death_cnt") > 0


# Charges and damages


def is_speeding_charge() -> Column:
    return col("charge").contains(labels.SPEED)


def has_no_damaged_property() -> Column:
    """True if ``damaged_property`` is null or NONE. Never returns null."""
    damaged_property = col("damaged_property")
    return damaged_property.isNull() | (damaged_property == labels.NONE)
