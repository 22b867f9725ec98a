"""A toxicity classifier trained by weak supervision.

Noisy labeling functions vote on every training document. A generative label model weights them by
their agreement and converts each document's votes into a probability of toxicity. A linear
classifier is trained on these soft labels, so it generalises to terms no labeling function covers.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    log,
    struct,
    transform,
    zeroifnull,
)

from wreckoner.llm.label_model import LabelModel, fit_label_model
from wreckoner.llm.tasks import (
    block_udf,
    deterministic_rand,
    share,
    checkpoint_to_storage,
)
from wreckoner.llm.toxicity_voters import (
    PATTERNS,
    WORD_LISTS,
    LabelingFunctions,
    find_terms,
    build_lexicon,
    mine_lexicons,
    compute_term_rates,
    matching_term_counts,
)
from wreckoner.sources.scratch import temporary_folder

# Counts of all vote combinations are collected to the driver, and n functions can produce 2**n.
MAX_LABELING_FUNCTIONS = 20
# L2 regularisation strength, relative to the loss of a single document.
REGULARISATION_DOCS = 0.1
# Term frequency is capped so that length alone cannot make a text score as toxic.
MAX_TERM_FREQUENCY = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over ``terms`` in ascending order, and the labeling functions behind it."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float
    voters: LabelingFunctions
    label_model: LabelModel

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        doc_indices, terms, term_freqs = find_terms(texts, self.terms)
        weights = self.weights[np.searchsorted(self.terms, terms)] * np.minimum(
            term_freqs, MAX_TERM_FREQUENCY
        )
        log_odds = self.intercept + np.bincount(doc_indices, weights, len(texts))
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    word_lists: Mapping[str, str] = WORD_LISTS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_size: int = 5_000,
) -> ToxicityModel:
    """Train a model on ``docs``. ``labels`` may assign ``toxic`` (0 or 1) to some by ``doc_id``.

    Null labels are ignored, and conflicting labels resolve to 1. The label model is fitted on the
    votes of all documents. Lexicons are mined from a sample of at most ``sample_size`` labelled
    documents, and the classifier is fitted on those plus about ``sample_size`` others. If either
    class has no training signal, every text gets the same score.
    """
    labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labels = labels.agg(F.max(col("toxic").cast("int")).alias("label"))
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    with temporary_folder(docs.sparkSession) as folder:
        sample = checkpoint_to_storage(_draw_sample(texts, labels, sample_size), folder)
        lexicons = {name: build_lexicon(words) for name, words in word_lists.items()}
        labeling_fns = LabelingFunctions(
            lexicons | mine_lexicons(sample.dropna(subset="label")), dict(patterns)
        )
        if len(labeling_fns.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"there can be {MAX_LABELING_FUNCTIONS} voters, the mined lexicons included"
            )
        votes = block_udf(labeling_fns.votes, "bigint")("text").alias("votes")

        doc_votes = texts.select("doc_id", votes).join(labels, "doc_id", "left")
        vote_counts = doc_votes.groupBy("votes", "label").count().toArrow()
        vote_counts = vote_counts.sort_by(
            [("votes", "ascending"), ("label", "ascending")]
        )
        vote_matrix = (
            vote_counts["votes"].to_numpy()[:, None]
            >> np.arange(len(labeling_fns.names))
        ) & 1
        known_labels = (
            vote_counts["label"].cast(pa.float64()).fill_null(np.nan).to_numpy()
        )
        label_model = fit_label_model(
            vote_matrix, vote_counts["count"].to_numpy(), known_labels
        )

        unique_votes, first_indices = np.unique(
            vote_counts["votes"].to_numpy(), return_index=True
        )
        posteriors = pa.table(
            {
                "votes": unique_votes,
                "chance": label_model.posterior(vote_matrix[first_indices]),
            }
        )
        examples = (
            sample.select("text", "label", votes)
            .join(broadcast(docs.sparkSession.createDataFrame(posteriors)), "votes")
            .select("text", coalesce("label", "chance").alias("chance"))
        )
        return ToxicityModel(
            *_fit_classifier(checkpoint_to_storage(examples, folder), folder),
            labeling_fns,
            label_model,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with its ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5).

    A null or empty text gets the same score as a text with none of the model's terms.
    """
    broadcast_model = share(docs.sparkSession, model)
    score_udf = block_udf(lambda texts: broadcast_model.value.scores(texts), "double")
    scored = docs.select("doc_id", score_udf("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _draw_sample(texts: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample and deduplicate texts. Only those from the labelled sample have a ``label``."""
    labelled = labels.join(texts, "doc_id", "left_semi").orderBy(
        deterministic_rand("doc_id"), "doc_id"
    )
    sampled = texts.join(broadcast(labelled.limit(size)), "doc_id", "left").filter(
        isnotnull("label") | (deterministic_rand("text") * texts.count() < size)
    )
    return sampled.groupBy("text").agg(F.max("label").alias("label"))


def _select_significant_terms(rates: DataFrame, base_rate: float) -> np.ndarray:
    """Return terms with a rate significantly above ``base_rate``, correcting for multiple tests."""
    rate = least("rate", lit(1 - 1e-9))
    kl_divergence = rate * log(rate / base_rate) + (1 - rate) * log(
        (1 - rate) / (1 - base_rate)
    )
    threshold = log(rates.agg(count("*")).scalar())
    significant = rates.filter(
        (rate > base_rate) & (col("count") * kl_divergence > threshold)
    )
    return np.sort(significant.toArrow()["term"].to_numpy())


def _fit_classifier(
    examples: DataFrame, folder: str
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a logistic regression of ``chance`` on significant term counts, with weights >= 0."""
    n_examples, n_toxic = examples.agg(count("*"), zeroifnull(F.sum("chance"))).first()
    base_rate = (n_toxic + 0.5) / (n_examples + 2)
    terms = _select_significant_terms(
        checkpoint_to_storage(compute_term_rates(examples), folder), base_rate
    )
    if not len(terms) or min(n_toxic, n_examples - n_toxic) < 1:
        return terms[:0], np.zeros(0), np.log(base_rate / (1 - base_rate))
    occurrences = transform(
        matching_term_counts(terms, "text"),
        lambda term_count: array_repeat(
            term_count["term"].cast("string"),
            least(term_count["uses"], lit(MAX_TERM_FREQUENCY)).cast("int"),
        ),
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, terms)), "terms", "features"
    )
    vectors = vectorizer.transform(examples.withColumn("terms", flatten(occurrences)))

    def make_weighted_label(label: float, weight: Column) -> Column:
        return struct(lit(label).alias("label"), F.sum(weight).alias("weight"))

    # A soft-labelled example counts towards both classes, weighted by the probability of each.
    weighted_labels = array(
        make_weighted_label(1.0, col("chance")),
        make_weighted_label(0.0, 1 - col("chance")),
    )
    weighted_examples = (
        vectors.groupBy("features")
        .agg(weighted_labels.alias("both"))
        .select("features", inline("both"))
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=REGULARISATION_DOCS / n_examples,
        standardization=False,
        lowerBoundsOnCoefficients=Matrices.dense(1, len(terms), np.zeros(len(terms))),
        maxIter=60,
        tol=1e-5,
    ).fit(checkpoint_to_storage(weighted_examples, folder))
    return terms, model.coefficients.toArray(), model.intercept
