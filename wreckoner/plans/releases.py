"""Data releases for downstream use: anonymised persons, cleaned tables and a vehicle master."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_substr,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

from wreckoner import labels
from wreckoner.config import validate_output_paths
from wreckoner.functions import conditions as C
from wreckoner.functions.measures import age_band, sum_or_zero
from wreckoner.functions.text import column_named, normalised
from wreckoner.operators.components import with_component
from wreckoner.operators.edits import one_replacement_patterns
from wreckoner.operators.joins import join_aggregated, join_adaptive_skew
from wreckoner.operators.key_filter import flag_probable_matches
from wreckoner.operators.keyed import flag_keys, union_by_name
from wreckoner.operators.skew import summarise_by_key
from wreckoner.schema import PERSONS, RECORD_TABLES, UNIT_KEY, UNITS, TableSpec
from wreckoner.session import map_concurrently, overriding
from wreckoner.sources.files import publish, write_table
from wreckoner.sources.scratch import (
    materialise,
    materialise_partitioned,
    scratch_folder,
    temporary_folder,
)
from wreckoner.sources.tables import CrashTables, open_tables, table_path

MIN_CROWD = 5
PERSON_OUTCOMES = (
    "prsn_type_id",
    "prsn_airbag_id",
    "prsn_rest_id",
    "prsn_injry_sev_id",
    "death_cnt",
)
VEHICLE_LABELS = ("veh_make_id", "veh_body_styl_id", "veh_color_id")
VEHICLE_ROWS_PER_TASK = 125_000
CLEANING_ACCOUNT = (
    "table_name string, rows_read bigint, changed_values bigint, null_key_rows bigint, "
    "orphan_rows bigint, repeated_rows bigint, superseded_rows bigint, rows_kept bigint, "
    "null_values bigint"
)

_VERDICT = ("_fault", "_changed", "_delivered")
# Each task writes at most three partitions. One open writer for each avoids a sort by partition.
_UNSORTED_PARTS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def anonymise_persons(tables: CrashTables, k: int = MIN_CROWD) -> DataFrame:
    """Apply k-anonymity to person records by dropping keys and generalising quasi-identifiers.

    The quasi-identifiers are ZIP code, age band, gender and ethnicity. ``release_level`` 1 keeps
    five ZIP digits, level 2 keeps three and level 3 keeps none. A record is released at the first
    level where its group has at least ``k`` records, excluding those released at earlier levels.
    The remaining records get level 4, with all quasi-identifiers suppressed.
    """
    demographic_cols = ("age_band", "prsn_gndr_id", "prsn_ethnicity_id")
    zip_area = regexp_substr("drvr_zip", lit(r"\A[0-9]{5}")).alias("zip_area")
    quasi_ids = struct(
        zip_area, age_band().alias("age_band"), *demographic_cols[1:]
    ).alias("traits")
    records = materialise(tables.records(PERSONS, quasi_ids, *PERSON_OUTCOMES))

    areas = {
        1: col("traits.zip_area"),
        2: substring("traits.zip_area", 1, 3),
        3: lit(None),
    }
    level = col("release_level")
    max_level = len(areas) + 1
    groups = (
        records.groupBy("traits").count().withColumn("release_level", lit(max_level))
    )
    for candidate_level, area in areas.items():
        # Each window partition holds at most one row per five-digit ZIP code.
        group_window = Window.partitionBy(
            area, *(f"traits.{name}" for name in demographic_cols)
        )
        unreleased_count = F.sum(when(level == max_level, col("count"))).over(
            group_window
        )
        assigned_level = when(
            (level == max_level) & (unreleased_count >= k), candidate_level
        )
        groups = groups.withColumn("release_level", assigned_level.otherwise(level))
    return join_adaptive_skew(records, groups, ["traits"], may_broadcast=True).select(
        level,
        coalesce(*(when(level == n, area) for n, area in areas.items())).alias(
            "zip_area"
        ),
        *(
            when(level < max_level, col("traits")[name]).alias(name)
            for name in demographic_cols
        ),
        *PERSON_OUTCOMES,
    )


def clean_tables(
    tables: CrashTables, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Write the six cleaned tables as a data directory and return audit counts for all input rows.

    Strings are uppercased and their spaces collapsed; empty strings and missing-value labels become
    null. Null-key and orphan rows are written to ``quarantine`` as JSON with their raw values. The
    rest are deduplicated, and each unit keeps its latest row, with ties broken by completeness.
    """
    spark = tables.units.sparkSession
    with temporary_folder(spark) as folder, overriding(spark, _UNSORTED_PARTS):
        is_duplicate = (count("*") > 1).alias("_repeats")
        unit_keys = (
            tables.units.dropna(subset=UNIT_KEY).groupBy(*UNIT_KEY).agg(is_duplicate)
        )
        unit_keys = materialise_partitioned(unit_keys, ["_repeats"], folder)

        def clean(spec: TableSpec) -> tuple[tuple, DataFrame]:
            path = table_path(output_dir, spec.name)
            return _clean_table(
                tables[spec.name], spec, unit_keys, path, file_format, folder
            )

        audit_rows, quarantined = zip(*map_concurrently(spark, clean, RECORD_TABLES))
        write_table(union_by_name(quarantined), f"{output_dir}/quarantine", "parquet")
    return spark.createDataFrame(list(audit_rows), CLEANING_ACCOUNT)


def _with_rejection_reason(
    df: DataFrame, spec: TableSpec, unit_keys: DataFrame
) -> DataFrame:
    """Add a ``_fault`` column with the rejection reason, or null for valid rows."""
    reason = when(C.any_column(spec.key, isnull), "null_key")
    if spec is UNITS:
        return df.withColumn("_fault", reason)
    parent_keys = unit_keys.select(*UNIT_KEY, lit(True).alias("_known"))
    if spec.key != UNIT_KEY:
        parent_keys = flag_keys(unit_keys, spec.key, "_known")
    joined = join_adaptive_skew(df, parent_keys, spec.key, "left")
    reason = reason.when(isnull("_known"), "orphan").alias("_fault")
    return joined.select(*map(column_named, df.columns), reason)


def _clean_rows(judged: DataFrame) -> DataFrame:
    """Normalise string columns and add audit columns.

    ``_changed`` counts the modified values; ``_delivered`` holds each rejected row as raw JSON.
    """
    dtypes = judged.drop("_fault").dtypes
    string_cols = [name for name, data_type in dtypes if data_type == "string"]
    raw_record = struct(*(column_named(name) for name, _ in dtypes))
    json_options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    # Clean the strings as one array: per-column expressions exceed the JVM's compilation size limit.
    raw_values = array(*map(column_named, string_cols)).cast("array<string>")
    unchanged = zip_with(
        raw_values, "_cleaned", lambda before, after: before.eqNullSafe(after)
    )
    output_cols = {
        **{name: col("_cleaned")[index] for index, name in enumerate(string_cols)},
        "_changed": size(array_remove(unchanged, True)),
        "_delivered": when(isnotnull("_fault"), to_json(raw_record, json_options)),
    }
    cleaned = transform(transform(raw_values, normalised), _null_if_missing)
    return (
        judged.withColumn("_cleaned", cleaned).withColumns(output_cols).drop("_cleaned")
    )


def _clean_table(
    df: DataFrame,
    spec: TableSpec,
    unit_keys: DataFrame,
    path: str,
    file_format: str,
    folder: str,
) -> tuple[tuple, DataFrame]:
    """Write one cleaned table and return its ``CLEANING_ACCOUNT`` row and quarantined records.

    Metrics are observed in the write tasks. This avoids an extra pass, and Spark counts each write
    task's metrics only once, even if the task is retried.
    """
    input_observations = []
    output_observation = Observation()

    def validate_and_clean(subset: DataFrame) -> DataFrame:
        input_observations.append(Observation())
        return _clean_rows(_with_rejection_reason(subset, spec, unit_keys)).observe(
            input_observations[-1],
            count("*").alias("rows"),
            sum_or_zero("_changed").alias("changed"),
            count_if(col("_fault") == "null_key").alias("null_keys"),
            count_if(col("_fault") == "orphan").alias("orphans"),
        )

    unique, to_check = _split_units(df, unit_keys) if spec is UNITS else (None, df)
    validated = materialise_partitioned(
        validate_and_clean(to_check), ["_fault"], folder
    )
    clean, superseded = validated.filter(isnull("_fault")).drop(*_VERDICT).distinct(), 0
    if spec is UNITS:
        clean, superseded = _deduplicate_units(
            validate_and_clean(unique).drop(*_VERDICT), clean, folder
        )
    # Projections use codegen but observed expressions are interpreted, so only observe the sum.
    null_count = _count_cells([column_named(name).isNull() for name in clean.columns])
    observed = clean.withColumn("_nulls", null_count).observe(
        output_observation,
        count("*").alias("rows"),
        sum_or_zero("_nulls").alias("nulls"),
    )
    publish(observed.drop("_nulls"), path, file_format)

    rows_read, changed, null_keys, orphans = (
        sum(observation.get[name] for observation in input_observations)
        for name in ("rows", "changed", "null_keys", "orphans")
    )
    written = output_observation.get["rows"]
    null_values = output_observation.get["nulls"]
    duplicates = rows_read - null_keys - orphans - superseded - written
    metrics = (
        rows_read,
        changed,
        null_keys,
        orphans,
        duplicates,
        superseded,
        written,
        null_values,
    )
    return (spec.name, *metrics), _set_aside(validated, spec)


def _split_units(units: DataFrame, unit_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split units into rows with a guaranteed unique key and rows whose key may be duplicate or null.

    Most rows have a unique key, so they skip deduplication and go straight to the cleaned table.
    """
    units = flag_probable_matches(
        units, unit_keys.filter("_repeats"), UNIT_KEY, "_repeats"
    )
    needs_check = col("_repeats") | C.any_column(UNIT_KEY, isnull)
    return units.filter(~needs_check).drop("_repeats"), units.filter(needs_check).drop(
        "_repeats"
    )


def _deduplicate_units(
    unique: DataFrame, versions: DataFrame, folder: str
) -> tuple[DataFrame, int]:
    """Return one row per unit and the number of superseded rows in ``versions``."""
    versions = materialise(versions, folder)
    (superseded,) = versions.agg(count("*") - count_distinct(*UNIT_KEY)).first()
    return unique.union(_latest_versions(versions)), superseded


def _latest_versions(units: DataFrame) -> DataFrame:
    """Return the latest row per unit, breaking ties by most non-nulls, then by greatest values."""
    non_null_count = sum(
        column_named(name).isNotNull().cast("int") for name in units.columns
    )
    latest = F.max(struct("report_ts", non_null_count, struct("*").alias("row")))
    return units.groupBy(*UNIT_KEY).agg(latest.alias("_best")).select("_best.row.*")


def _set_aside(judged: DataFrame, spec: TableSpec) -> DataFrame:
    return judged.filter(isnotnull("_fault")).select(
        lit(spec.name).alias("table_name"),
        col("_fault").alias("reason"),
        col("_delivered").alias("record"),
    )


def _null_if_missing(text: Column) -> Column:
    return when(~text.isin("", *labels.MISSING_VALUE_LABELS), text)


def _count_cells(conditions: list[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), lit(0))


def build_vehicle_master(tables: CrashTables) -> DataFrame:
    """Return one row per vehicle with all its ``vins`` and its most frequent VIN and known labels.

    VINs are trimmed and uppercased, and unusable ones are dropped. Two VINs match if they differ in
    one position and share a known make. Each connected component of matches is one vehicle.
    """
    vin = translate(trim("vin"), ascii_lowercase, ascii_uppercase)
    label_cols = (
        when(~col(n).isin(*labels.MISSING_VALUE_LABELS), col(n)).alias(n)
        for n in VEHICLE_LABELS
    )
    with temporary_folder(tables.units.sparkSession) as folder:
        records = tables.records(UNITS, vin.alias("vin"), *label_cols, "crash_id")
        records = materialise(records.filter(C.has_usable_vin()), folder)
        vin_makes = materialise(
            records.select("vin", "veh_make_id").dropna().distinct(), folder
        )
        # At most 36 VINs match a pattern, and an edge from each to the smallest connects them all.
        edges = one_replacement_patterns(vin_makes, "vin", C.VIN_LENGTH).select(
            F.min("vin").over(Window.partitionBy("gap", "rest", "veh_make_id")), "vin"
        )
        records = materialise(with_component(records, "vin", edges, folder=folder))
    return summarise_by_key(
        records, ["component"], _merge_vehicle_records, VEHICLE_ROWS_PER_TASK
    )


def _merge_vehicle_records(records: DataFrame) -> DataFrame:
    """Merge the records of each ``component`` into a single row."""
    fields = ("vin", *VEHICLE_LABELS)
    # Use inline rather than unpivot, which would lose the existing partitioning by vehicle.
    field_values = array(
        *(struct(lit(n).alias("field"), col(n).alias("value")) for n in fields)
    )
    value_counts = records.select("component", inline(field_values)).dropna(
        subset="value"
    )
    value_counts = value_counts.groupBy("component", "field", "value").count()

    def get_mode(field: str) -> Column:
        is_field = col("field") == field
        return F.min(when(is_field, struct(-col("count"), "value")))["value"].alias(
            field
        )

    vins = collect_list(when(col("field") == "vin", col("value")))
    attributes = value_counts.groupBy("component").agg(
        get_mode("vin"),
        array_join(sort_array(vins), "|").alias("vins"),
        *map(get_mode, VEHICLE_LABELS),
    )
    totals = records.groupBy("component").agg(
        count("*").alias("unit_rows"), count_distinct("crash_id").alias("crashes")
    )
    return join_aggregated(attributes, totals, ["component"]).drop("component")


# Entry points


def anonymous_person_release(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish person records for sharing, anonymised using k-anonymity with k = 5."""
    return publish(
        anonymise_persons(open_tables(spark, data_dir)), output_path, file_format
    )


def clean_record_tables(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the six tables with normalised strings, deduplicated units and no orphan rows."""
    output_path = output_path or scratch_folder(spark)
    validate_output_paths(
        [table_path(output_path, UNITS.name)], [table_path(data_dir, UNITS.name)], spark
    )
    return clean_tables(open_tables(spark, data_dir), output_path, file_format)


def vehicle_master(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish one record per vehicle, merging inconsistently formatted and mistyped VINs."""
    return publish(
        build_vehicle_master(open_tables(spark, data_dir)), output_path, file_format
    )
