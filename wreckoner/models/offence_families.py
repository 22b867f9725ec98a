"""Clustering of free-text charges into offence families.

Each wording (normalised charge text) links to a parent: the most similar of the more frequent
wordings, if any meets the similarity threshold. This clusters typos and added remarks around the
canonical wording of an *offence*. A wording has at most one parent, so an outlier cannot merge two
offences. Offences with no words in common are then linked by their typical details: both "SPEEDING"
and "TOO FAST FOR BEND" often end in "# IN # ZONE". Any recurring wording can form its own family.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_union,
    ceil,
    col,
    collect_list,
    concat,
    exists,
    explode,
    least,
    levenshtein,
    lit,
    log1p,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    trim,
)

from wreckoner import labels
from wreckoner.functions.measures import most_frequent, sum_where
from wreckoner.operators.components import with_component
from wreckoner.operators.joins import join_adaptive_skew, semi_join
from wreckoner.operators.sequences import sequence_rows
from wreckoner.operators.skew import find_hot_keys
from wreckoner.plans.linkage import count_charge_spellings
from wreckoner.sources.scratch import materialise, temporary_folder
from wreckoner.sources.tables import CrashTables, open_tables

RUN_LENGTH = 3
# A wording matches a candidate parent if it contains this share of its IDF-weighted n-grams.
CONTAINS = 0.8
# A lower threshold applies if it is met both ways and the wording is rare enough to be a typo.
RESEMBLES, SLIP_SHARE = 0.55, 0.02
# An offence links to the one that uses a detail most, if the detail appears in at least these
# shares of the source's and the target's charges respectively.
TYPICAL_OF_JOINER, TYPICAL_OF_HOME = 0.1, 0.05


def find_offence_families(tables: CrashTables) -> DataFrame:
    """Assign each charge spelling to an offence family.

    ``topic_id`` ranks families by charge count and ``topic`` is the most frequent spelling.
    ``speeding`` flags families in which most charges mention speed. Placeholders, texts without
    words and unmatched singleton charges have a null family.
    """
    with temporary_folder(tables.charges.sparkSession) as folder:
        spellings = count_charge_spellings(tables).withColumn(
            "wording", _normalise_wording(col("spelling"))
        )
        spellings = materialise(spellings, folder)
        offences = _find_offences(spellings, folder)
        members = materialise(_look_up(spellings, offences, "wording", "left"), folder)
        components = with_component(
            offences.select("offence").distinct(),
            "offence",
            _link_offences_by_details(members),
            folder=folder,
        )
        members = materialise(_look_up(members, components, "offence", "left"))
    mentions_speed = col("spelling").contains(labels.SPEED)
    families = materialise(
        members.dropna(subset="component")
        .groupBy("component", lit(True).alias("all"))
        .agg(
            (-F.sum("charge_rows")).alias("smallness"),
            most_frequent("spelling", "charge_rows").alias("topic"),
            (sum_where("charge_rows", mentions_speed) * 2 > F.sum("charge_rows")).alias(
                "speeding"
            ),
        )
    )
    hot_keys = find_hot_keys(families, ["all"])
    families = sequence_rows(families, ["all"], ["smallness", "topic"], hot_keys)
    topic_id = col("position").cast("int").alias("topic_id")
    return (
        _look_up(members, families, "component", "left")
        .select("spelling", "charge_rows", topic_id, "topic", "speeding")
        .fillna({"speeding": False})
    )


def _find_offences(spellings: DataFrame, folder: str) -> DataFrame:
    """Map each ``wording`` to its ``offence``, if any: the canonical wording of its cluster."""
    with_letters = spellings.filter(col("wording").rlike(r"\p{L}"))
    wordings = with_letters.groupBy("wording").agg(F.sum("charge_rows").alias("rows"))
    # Ids follow the sort order of the wordings, so tie-breaking on either gives the same result.
    wordings = wordings.orderBy("wording").withColumn(
        "id", monotonically_increasing_id()
    )
    wordings = materialise(wordings, folder)
    members = with_component(
        wordings, "id", _find_parent_wordings(wordings, folder), folder=folder
    )
    clusters = members.groupBy("component").agg(
        most_frequent("wording", "rows").alias("offence"),
        F.sum("rows").alias("all_rows"),
    )
    is_placeholder = exists(
        lit(list(labels.NO_CHARGE_LABELS)),
        lambda label: levenshtein("offence", label, 1) >= 0,
    )
    offences = clusters.filter((col("all_rows") > 1) & ~is_placeholder)
    return _look_up(members, offences, "component").select("wording", "offence")


def _find_parent_wordings(wordings: DataFrame, folder: str) -> DataFrame:
    """Return edges from each wording's ``id`` to the id of its parent wording.

    Words and n-grams act as blocking keys: a wording is compared only with the most frequent
    wording for each key, so cost scales with total text length rather than the number of pairs.
    Exploded rows carry the id, as copying the wording into each would be quadratic in its length.
    """
    wordings = wordings.withColumn("runs", _char_ngrams("wording"))
    ngrams = wordings.select("id", "rows", explode("runs").alias("run"))
    idf = log1p(wordings.agg(F.sum("rows")).scalar() / col("uses"))
    weights = (
        ngrams.groupBy("run").agg(F.sum("rows").alias("uses")).withColumn("weight", idf)
    )
    blocking_key = explode(array_union("runs", split("wording", " ")))
    blocking_keys = wordings.select("id", "rows", blocking_key.alias("cue"))
    top_wordings = blocking_keys.groupBy("cue").agg(
        most_frequent("id", "rows").alias("other")
    )
    pairs = (
        _look_up(blocking_keys, top_wordings, "cue")
        .select("id", "other")
        .filter("id != other")
    )
    pairs = materialise(pairs.distinct(), folder)

    def sum_weights(ngrams_col: Column | str) -> Column:
        return aggregate(ngrams_col, lit(0.0), lambda acc, ngram: acc + ngram["weight"])

    candidate_ngrams = semi_join(
        ngrams.toDF("other", "other_rows", "run"), pairs, ["other"]
    )
    candidates = (
        _look_up(candidate_ngrams, weights, "run")
        .groupBy("other", "other_rows")
        .agg(sort_array(collect_list(struct("run", "weight"))).alias("other_runs"))
        .withColumn("other_weight", sum_weights("other_runs"))
    )
    # Wordings never contain the pipe delimiter, so a substring search only matches whole n-grams.
    joined_ngrams = array_join("runs", "|").alias("listed")
    sources = wordings.select("id", "rows", size("runs").alias("n_runs"), joined_ngrams)
    pairs = _look_up(_look_up(pairs, sources, "id"), candidates, "other")

    shared_ngrams = F.filter(
        "other_runs", lambda ngram: col("listed").contains(ngram["run"])
    )
    recall = col("of_other")
    precision = col("of_own")
    may_be_typo = col("rows") <= ceil(SLIP_SHARE * col("other_rows"))
    return (
        pairs.withColumn("of_other", sum_weights(shared_ngrams) / col("other_weight"))
        .withColumn("of_own", size(shared_ngrams) / col("n_runs"))
        .filter(
            (recall >= CONTAINS)
            | (may_be_typo & (least(recall, precision) >= RESEMBLES))
        )
        .withColumn("closeness", recall * precision)
        .groupBy("id")
        .agg(most_frequent("other", "closeness"))
    )


def _link_offences_by_details(members: DataFrame) -> DataFrame:
    """Return edges from each offence to the one it merges with, based on shared details.

    A detail is the words that a charge adds to its offence. Parenthesised remarks, such as statute
    citations, appear with all kinds of offences and are excluded.
    """
    cleaned = _normalise_wording(regexp_replace("spelling", r"\([^()]*\)", " "))
    detail = array_join(array_except(split(cleaned, " "), split("offence", " ")), " ")
    charges = members.dropna(subset="offence")
    totals = charges.groupBy("offence").agg(F.sum("charge_rows").alias("size"))
    counts = charges.groupBy("offence", detail.alias("detail")).agg(
        F.sum("charge_rows").alias("uses")
    )
    counts = _look_up(
        counts.filter(col("detail").rlike(r"\p{L}") & (col("uses") > 1)),
        totals,
        "offence",
    )
    share = col("uses") / col("size")
    targets = counts.filter(share >= TYPICAL_OF_HOME).groupBy("detail")
    targets = targets.agg(most_frequent("offence", "uses").alias("home"))
    return (
        _look_up(counts.filter(share >= TYPICAL_OF_JOINER), targets, "detail")
        .filter("home != offence")
        .groupBy("offence")
        .agg(most_frequent("home", "uses"))
    )


def _look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join with skew handling, as charge keys are skewed and lookups may be too big to broadcast."""
    return join_adaptive_skew(df, lookup_df, [key], how)


def _normalise_wording(spelling: Column) -> Column:
    """Normalise a spelling to space-separated words, replacing each number with #."""
    text = regexp_replace(spelling, r"\p{N}+", " # ")
    return trim(regexp_replace(text, r"[^\p{L}\p{M}#]+", " "))


def _char_ngrams(wording_col: str) -> Column:
    """Return the distinct character n-grams of a wording, padded with a space at each end."""
    padded = concat(lit(" "), wording_col, lit(" "))
    return array_distinct(regexp_extract_all(padded, lit(f"(?=(.{{{RUN_LENGTH}}}))")))


def charge_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster charges into families, to detect speeding even when the text does not mention it."""
    return find_offence_families(open_tables(spark, data_dir))
