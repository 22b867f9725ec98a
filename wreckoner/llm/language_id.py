"""Language identification using unigram models over a fixed, shared vocabulary of subword pieces.

Each language has its own probability for every piece. A text's likelihood is summed over all its
segmentations, so each language can favour a different segmentation of a word. Pieces never cross
word boundaries, so the forward algorithm runs only once per distinct word in a block of texts.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_distinct,
    get,
    lit,
    xxhash64,
)

from wreckoner.llm.ragged import (
    split_ranges,
    order_by_length_desc,
    batch_slices,
    sums,
    to_struct,
)
from wreckoner.llm.tasks import (
    block_udf,
    deterministic_rand,
    map_blocks,
    share,
    checkpoint_to_storage,
    aggregate_arrays,
)
from wreckoner.llm.trie import SuffixTrie
from wreckoner.llm.words import Spans, split_terms, to_bytes
from wreckoner.sources.scratch import temporary_folder

UNDETERMINED = "und"
# Caps the size of the broadcast model, which stores one value per piece and language.
MAX_LANGUAGES = 500
# Longer runs of letters are split into words of at most this many bytes.
WORD_BYTES = 256
LATTICE_CELLS = 1 << 20
# Fraction of each language's probability mass that is spread uniformly to cover unseen pieces.
SMOOTHING = 1e-3

# Maps each edge's word index and piece id to a row of log probabilities.
WeightFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LanguageModels:
    """``log_probabilities`` has a row for each piece of ``trie`` and a column per language."""

    trie: SuffixTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the natural log-likelihood of each text under each language."""
        words, word_ids, offsets = _dictionary_encode_words(texts)
        scores = np.zeros((len(words), len(self.languages)))
        for batch in _lattice_slices(words, len(self.languages)):
            lattice = _Lattice(self.trie, words[batch])
            forward = lattice.forward(
                lambda _, pieces: self.log_probabilities.take(pieces, 0)
            )
            scores[batch] = forward[lattice.last_nodes]
        return np.column_stack(
            [sums(column[word_ids], offsets) for column in scores.T.copy()]
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its posterior probability."""
        best = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if self.languages:
            joint = self.log_likelihoods(texts)[rows] + self.log_priors
            best[rows] = joint.argmax(axis=1)
            score[rows] = 1 / np.exp(joint - joint.max(axis=1, keepdims=True)).sum(
                axis=1
            )
        return to_struct(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best), score=score
        )


def read_pieces(model_file: str) -> list[bytes]:
    """Read the pieces of a SentencePiece model as UTF-8, with a space marking a word start."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    regular_ids = (
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    )
    return [model.id_to_piece(i).replace("▁", " ").encode() for i in regular_ids]


def train_language_models(
    docs: DataFrame,
    pieces: Sequence[bytes],
    docs_per_language: int | None = 5_000,
    iterations: int = 4,
) -> LanguageModels:
    """Fit a model per non-null ``lang`` by expectation maximisation over all segmentations.

    Each model is trained on a sample of up to about ``docs_per_language`` distinct texts; None
    uses all rows. All single bytes are added to ``pieces``, so any text can be segmented.
    """
    labelled = docs.select("lang", "text").dropna()
    totals = labelled.groupBy("lang").agg(
        F.count("*"), count_distinct(xxhash64("text"))
    )
    totals = sorted(totals.limit(MAX_LANGUAGES + 1).collect())
    doc_counts = {lang: n_rows for lang, n_rows, _ in totals}
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
    n_docs = np.array(list(doc_counts.values()), float)
    uniform = np.full((len(pieces), len(doc_counts)), -np.log(len(pieces)), np.float32)
    models = LanguageModels(
        SuffixTrie(pieces), list(doc_counts), np.log(n_docs / n_docs.sum()), uniform
    )
    if not doc_counts:
        return models
    language = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int")
    if docs_per_language is not None:
        # Duplicate texts are sampled together, so base the sampling rate on the distinct count.
        n_texts = get(lit([n_distinct for _, _, n_distinct in totals]), language)
        labelled = labelled.filter(
            deterministic_rand("text") < docs_per_language / n_texts
        ).distinct()
    with temporary_folder(docs.sparkSession) as folder:
        partial_counts = map_blocks(
            labelled.select(language.alias("language"), "text"),
            _count_words,
            "language int, text binary, count bigint",
        )
        word_counts = checkpoint_to_storage(
            partial_counts.groupBy("language", "text").agg(
                F.sum("count").alias("count")
            ),
            folder,
        )
        for _ in range(iterations):
            models = _run_em_step(models, word_counts)
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each ``doc_id`` with its ``lang_pred`` and that language's posterior ``score``.

    Case, digits and punctuation are ignored. A text without letters is ``und`` with score 0, as is
    every text if no language was trained. Ties are broken alphabetically.
    """
    predictions = docs.select("doc_id", _predict_language(docs, models).alias("found"))
    return predictions.select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, models: LanguageModels, min_score: float = 0.65
) -> DataFrame:
    """Keep the rows whose language is identified with a score of at least ``min_score``."""
    prediction = _predict_language(docs, models)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, models: LanguageModels) -> Column:
    broadcast_models = share(docs.sparkSession, models)
    predict_udf = block_udf(
        lambda texts: broadcast_models.value.predict(texts),
        "lang_pred string, score double",
        4 << 20,
    )
    return predict_udf("text")


def _run_em_step(models: LanguageModels, word_counts: DataFrame) -> LanguageModels:
    """Run one EM iteration: compute the expected count of each piece, then normalise."""
    broadcast_models = share(word_counts.sparkSession, models)
    n_languages = len(models.languages)

    def add_expected_counts(expected_counts: np.ndarray, block: pa.RecordBatch) -> None:
        log_probabilities = broadcast_models.value.log_probabilities
        for batch in _lattice_slices(block["text"], 1):
            language, count = (
                block[name][batch].to_numpy() for name in ("language", "count")
            )

            def get_edge_weights(rows: np.ndarray, pieces: np.ndarray) -> np.ndarray:
                return log_probabilities[pieces, language[rows], None]

            lattice = _Lattice(broadcast_models.value.trie, block["text"][batch])
            for rows, pieces, posterior in lattice.uses(get_edge_weights):
                np.add.at(
                    expected_counts,
                    pieces * n_languages + language[rows],
                    posterior * count[rows],
                )

    n_params = models.log_probabilities.size
    counts = aggregate_arrays(word_counts, add_expected_counts, n_params).reshape(
        -1, n_languages
    )
    broadcast_models.destroy()
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    smoothed = np.log((1 - SMOOTHING) * probs + SMOOTHING / len(probs)).astype(
        np.float32
    )
    return LanguageModels(models.trie, models.languages, models.log_priors, smoothed)


class _Lattice:
    """Segmentation lattice for a batch of words: a node per word prefix, an edge per piece.

    Nodes are ordered by prefix length, so that all words advance one byte per step.
    """

    def __init__(self, trie: SuffixTrie, words: pa.Array):
        data, offsets = to_bytes(words)
        sizes = np.diff(offsets)
        self.order, active_counts = order_by_length_desc(sizes)
        self.first_node = np.concatenate([[0], np.cumsum([len(words), *active_counts])])
        self.last_nodes = self.first_node[sizes] + np.argsort(self.order)
        starts = offsets[self.order]
        self.edges = {
            end: list(trie.matches(data, starts[:count] + end, end))
            for end, count in enumerate(active_counts, 1)
        }

    def forward(self, weight_fn: WeightFunction) -> np.ndarray:
        """Return, for every node, the log of the total probability of all paths that reach it."""
        width = weight_fn(self.order[:0], self.order[:0]).shape[1]
        forward = np.zeros((self.first_node[-1], width), np.float32)
        for end, edges in self.edges.items():
            paths = [
                (rows, self._extend(forward, weight_fn, end - size, rows, pieces))
                for size, rows, pieces in edges
            ]
            # Every byte is a piece, so the first edges cover all words and can scale log-sum-exp.
            scale = paths[0][1]
            total = np.ones(scale.shape)
            for rows, log_prob in paths[1:]:
                total[rows] += np.exp(log_prob - scale.take(rows, 0), dtype=float)
            forward[self.first_node[end] : self.first_node[end + 1]] = scale + np.log(
                total
            )
        return forward

    def uses(
        self, weight_fn: WeightFunction
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the word indices, piece ids and posterior probabilities of the edges."""
        forward = self.forward(weight_fn)
        node_posteriors = np.zeros(len(forward))
        node_posteriors[self.last_nodes] = 1
        for end, edges in reversed(self.edges.items()):
            for size, rows, pieces in edges:
                end_nodes = self.first_node[end] + rows
                log_prob = self._extend(forward, weight_fn, end - size, rows, pieces)
                posterior = (
                    node_posteriors[end_nodes]
                    * np.exp(log_prob - forward[end_nodes])[:, 0]
                )
                node_posteriors[self.first_node[end - size] + rows] += posterior
                yield self.order[rows], pieces, posterior

    def _extend(
        self,
        forward: np.ndarray,
        weight_fn: WeightFunction,
        start: int,
        rows: np.ndarray,
        pieces: np.ndarray,
    ) -> np.ndarray:
        return forward.take(self.first_node[start] + rows, 0) + weight_fn(
            self.order[rows], pieces
        )


def _lattice_slices(words: pa.Array, width: int) -> Iterator[slice]:
    return batch_slices(
        pc.binary_length(words).to_numpy(), LATTICE_CELLS // (width + 3)
    )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct space-prefixed words, each occurrence's word id, and the text offsets."""
    runs = split_terms(texts, "LM")
    run_indices, starts, ends = split_ranges(runs.starts, runs.ends, WORD_BYTES)
    spans = Spans(runs.data, starts, ends, np.searchsorted(run_indices, runs.offsets))
    encoded = spans.values().dictionary_encode()
    words = pc.binary_join_element_wise(b"", encoded.dictionary, b" ")
    return words, encoded.indices.to_numpy(), spans.offsets


def _count_words(block: pa.RecordBatch) -> pa.RecordBatch:
    words, word_ids, offsets = _dictionary_encode_words(block["text"])
    language = np.repeat(block["language"].to_numpy(), np.diff(offsets))
    pairs, counts = np.unique(
        word_ids.astype(np.int64) * MAX_LANGUAGES + language, return_counts=True
    )
    word, language = np.divmod(pairs, MAX_LANGUAGES)
    return pa.record_batch(
        {
            "language": language.astype(np.int32),
            "text": words.take(word),
            "count": counts,
        }
    )
