"""File sources and sinks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from wreckoner.functions.text import column_named
from wreckoner.sources.scratch import (
    hadoop_path,
    materialise,
    scratch_folder,
    temporary_folder,
)

# Text formats truncate timestamps to milliseconds by default. Binary formats ignore these options.
_TEXT_OPTIONS = {"header": True, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    *,
    header: bool = True,
    infer_schema: bool = True,
    **options: str | bool,
) -> DataFrame:
    """Read CSV with an unknown schema. Raises if the path is missing or unreadable.

    Without ``header`` the columns are named ``_c0``, ``_c1`` and so on. Without ``infer_schema``
    they are all strings, which saves a pass over the input. ``options`` go to Spark's CSV reader.
    """
    return spark.read.csv(path, header=header, inferSchema=infer_schema, **options)


def read_positional_csv(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read the first ``width`` fields of every line as strings, regardless of its field count.

    A backslash only escapes quotes.
    """
    return read_csv(
        spark,
        path,
        header=False,
        infer_schema=False,
        schema=", ".join(f"_c{position} string" for position in range(width)),
        charToEscapeQuoteEscaping="\0",
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile ``df``, returning one row per column with its position, type and non-null count."""
    column_profiles = [
        struct(
            lit(name.lower()).alias("column_name"),
            lit(position).alias("place"),
            lit(data_type).alias("inferred_type"),
            count(column_named(name)).alias("filled_rows"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_profiles).alias("columns")).select(inline("columns"))


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "csv",
    partition_by: Sequence[str] = (),
    **options: str | bool,
) -> None:
    """Overwrite ``path`` with ``df``, in any format that Spark can write.

    Spark clears the path before computing any rows. If the path exists, the rows are therefore
    staged and the format is tested in a temporary folder first, so that existing data can only be
    lost if the final copy fails.

    Every CSV file has a header. Unless overridden by ``options``, CSV trims leading and trailing
    whitespace, does not distinguish empty strings from null, and drops a row whose only column is
    null.
    """

    def save(output_df: DataFrame, target_path: str) -> None:
        writer = (
            output_df.write.format(file_format)
            .mode("overwrite")
            .options(**_TEXT_OPTIONS | options)
        )
        writer.save(
            target_path,
            partitionBy=list(partition_by) or None,
            partitionOverwriteMode="static",
        )

    file_system, jvm_path = hadoop_path(df.sparkSession, path)
    if not file_system.exists(jvm_path):
        save(df, path)
        return
    with temporary_folder(df.sparkSession) as folder:
        # Dry-run on a new empty DataFrame; using ``df`` would consume any attached Observation.
        save(df.sparkSession.createDataFrame([], df.schema).limit(0), f"{folder}/trial")
        save(materialise(df, folder), path)


def read_table(
    spark: SparkSession, path: str, schema: StructType | str, file_format: str = "csv"
) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    options = (
        {"header": True, "multiLine": True} if file_format.lower() == "csv" else {}
    )
    return spark.read.load(path, file_format, schema, **options)


def publish(
    df: DataFrame,
    path: str | None = None,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the table read back from it.

    ``path`` defaults to a scratch folder. CSV output preserves leading and trailing whitespace, and
    single-column output is quoted so that a null is not written as a blank line.
    """
    path = path or f"{scratch_folder(df.sparkSession)}/table"
    quote_all = len(df.columns) - len(partition_by) == 1
    write_table(df, path, file_format, partition_by, quoteAll=quote_all, **_KEEP_SPACES)
    written_df = read_table(df.sparkSession, path, df.schema, file_format)
    return written_df.select(*df.columns) if partition_by else written_df
