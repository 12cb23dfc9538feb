"""Toxicity scoring with a weighted lexicon, and lexicon training from labelled documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftally.llm.corpus import WorkerSingleton, let, map_texts, select_id_and_text
from shelftally.llm.lexicon import TextNormalizer, TermMatcher
from shelftally.storage.scratch import materialize, temporary_folder

# Common English insults, treated as toxic unless the training data indicates otherwise.
INSULTS = """
    asshole* bastard* bitch* clown cretin* disgusting dumb dumbass* fool fuck* garbage idiot
    imbecile* jerk loser moron pathetic pig scum scumbag* stupid trash worthless
""".split()
# Allowlist of harmless phrases that contain a word often used as an insult.
EXCEPTIONS = (
    "clown fish",
    "circus clown*",
    "dumb terminal*",
    "fool proof",
    "garbage collect*",
    "guinea pig*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "loser bracket*",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin",
    "trash can",
)

# Added to the word count to limit the impact of a single match in a very short text.
_LENGTH_OFFSET = 50
_STEM_LETTERS = (4, 5, 6, 7)
# Candidate term thresholds: toxic document frequency and toxic-to-clean rate ratio.
_MIN_TOXIC_EXAMPLES = 3
_MIN_RATE_RATIO = 8
# A strong indicator matches mostly toxic examples, with this log-likelihood ratio over chance.
_MIN_STRONG_EVIDENCE = 10
_FIT_ITERATIONS = 60


@dataclass(frozen=True)
class Lexicon:
    """Term ``weights``, a ``bias`` (the log-odds with no matches) and allowlisted ``exceptions``.

    A term is a word or phrase; a trailing ``*`` marks a stem. Matches inside an exception phrase
    are ignored.
    """

    weights: Mapping[str, float]
    bias: float
    exceptions: Sequence[str] = EXCEPTIONS


# For use without labels: two insults make a text of up to 350 words toxic.
DEFAULT_LEXICON = Lexicon(dict.fromkeys(INSULTS, 40.0), bias=-4.0)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_words``, ``n_hits`` and matched ``terms`` per row.

    The log-odds are ``bias + sum(match weights) / sqrt(n_words + _LENGTH_OFFSET)``. When several
    terms start at the same word, the longest match is used. Null or empty text is scored from the
    bias alone. Null ids and duplicate rows are preserved. Requires no shuffle.
    """
    terms = list(lexicon.weights)
    finder = WorkerSingleton(
        docs.sparkSession, partial(TermMatcher, exceptions=lexicon.exceptions), terms
    )
    schema = "score double, n_words bigint, n_hits bigint, terms array<string>"
    return map_texts(
        select_id_and_text(docs), partial(_score_texts, lexicon, finder), schema
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTIONS,
    examples_per_class: int = 10_000,
    max_terms: int = 1000,
    penalty: float = 0.005,
) -> Lexicon:
    """Train a lexicon using the ``doc_id`` and ``toxic`` (0 or 1) columns of ``labels``.

    Samples up to ``examples_per_class`` documents per class by hash. Logistic regression fits
    weights for ``INSULTS`` and the ``max_terms`` words and stems most associated with toxicity,
    and the L1 ``penalty`` removes redundant terms. Rows with a null id or label are ignored, and
    ids with conflicting labels are treated as toxic. Falls back to the ``DEFAULT_LEXICON`` weights
    if either class has no examples.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = labels_by_doc.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    with temporary_folder(docs.sparkSession) as temp_dir:
        doc_labels = materialize(doc_labels, temp_dir)
        examples = materialize(
            _sample_normalized_examples(docs, doc_labels, examples_per_class), temp_dir
        )
        class_sizes = _class_sizes(doc_labels)
        sample_sizes = _class_sizes(examples)
        if not sample_sizes.all():
            return replace(DEFAULT_LEXICON, exceptions=exceptions)
        candidate_terms = _select_informative_terms(examples, sample_sizes, max_terms)
        terms = [term for term in candidate_terms if term not in INSULTS] + INSULTS
        match_terms = partial(_match_normalized_texts, terms, exceptions)
        matches = map_texts(
            examples, match_terms, "n_words bigint, hits array<int>"
        ).toArrow()
    weights, bias = _fit_weights(
        matches.sort_by("family"), class_sizes / sample_sizes, terms, penalty
    )
    return Lexicon(
        {term: w for term, w in zip(terms, weights.tolist()) if w}, bias, exceptions
    )


def _score_texts(
    lexicon: Lexicon, finder: WorkerSingleton[TermMatcher], texts: pa.Array
) -> tuple:
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    normalized = finder.get().fold(texts.to_pylist())
    matches = list(map(finder.get().find, normalized))
    n_words = _count_words(normalized)
    weight_sums = np.array([sum(weights[i] for i in ids) for ids in matches])
    score = _sigmoid(lexicon.bias + weight_sums / _length_scale(n_words))
    return (
        score,
        n_words,
        list(map(len, matches)),
        [sorted({terms[i] for i in ids}) for ids in matches],
    )


def _count_words(normalized: list[str]) -> np.ndarray:
    return np.array([text.count(" ") - 1 for text in normalized])


def _length_scale(n_words: np.ndarray) -> np.ndarray:
    return np.sqrt(n_words + _LENGTH_OFFSET)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _class_sizes(labelled: DataFrame) -> np.ndarray:
    return np.array(
        labelled.selectExpr("count_if(NOT toxic)", "count_if(toxic)").first()
    )


def _sample_normalized_examples(
    docs: DataFrame, doc_labels: DataFrame, per_class: int
) -> DataFrame:
    """Sample and normalize texts, keeping one per near-duplicate group (``family``).

    Groups are identified by a MinHash of word bigrams. Without deduplication, every rare word in
    a heavily duplicated toxic text would appear to indicate toxicity.
    """
    shuffled = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = shuffled.filter("toxic").limit(per_class)
    sample = sample.union(shuffled.filter("NOT toxic").limit(per_class))
    texts = select_id_and_text(docs).join(F.broadcast(sample), "doc_id").drop("doc_id")
    normalized = map_texts(
        texts, lambda block: [TextNormalizer()(block.to_pylist())], "text string"
    )
    minhash_sql = "array_min(transform(words, (word, i) -> xxhash64(toxic, word, get(words, i + 1))))"
    minhash = F.expr(let({"words": "split(text, ' ')"}, minhash_sql)).alias("family")
    return normalized.groupBy("toxic", minhash).agg(F.min("text").alias("text"))


def _select_informative_terms(
    examples: DataFrame, sample_sizes: np.ndarray, max_terms: int
) -> list[str]:
    """Return the words and stems most associated with the toxic class, strongest first."""
    stems = (
        f"transform(filter(words, word -> length(word) >= {n}), word -> left(word, {n}) || '*')"
        for n in _STEM_LETTERS
    )
    terms = let(
        {"words": "array_remove(array_distinct(split(text, ' ')), '')"},
        f"concat(words, array_distinct(concat({', '.join(stems)})))",
    )
    ratio = (F.col("in_toxic") / int(sample_sizes[1])) / (
        (F.col("in_clean") + 0.5) / int(sample_sizes[0])
    )
    ranked = (
        examples.selectExpr("toxic", f"explode({terms}) AS term")
        .groupBy("term")
        .agg(
            F.expr("count_if(toxic) AS in_toxic"),
            F.expr("count_if(NOT toxic) AS in_clean"),
        )
        .filter((F.col("in_toxic") >= _MIN_TOXIC_EXAMPLES) & (ratio >= _MIN_RATE_RATIO))
        .orderBy(
            F.desc(F.col("in_toxic") * F.log(ratio)),
            F.col("term").endswith("*"),
            "term",
        )
    )
    return [row.term for row in ranked.take(max_terms)]


def _match_normalized_texts(
    terms: list[str], exceptions: Sequence[str], texts: pa.Array
) -> tuple:
    normalized = texts.to_pylist()
    return _count_words(normalized), list(
        map(TermMatcher(terms, exceptions).find, normalized)
    )


def _is_strong_indicator(term: str, labels: np.ndarray, base_rate: float) -> bool:
    """Return whether a term strongly indicates toxicity, given the labels of matching examples."""
    if term in INSULTS:
        return 2 * labels.sum() >= len(labels)
    if 2 * labels.sum() <= len(labels) or labels.mean() <= base_rate:
        return False
    term_probs, base_probs = (
        np.where(labels, rate, 1 - rate) for rate in (labels.mean(), base_rate)
    )
    return np.log(term_probs / base_probs).sum() >= _MIN_STRONG_EVIDENCE


def _fit_weights(
    examples: pa.Table, class_weights: np.ndarray, terms: list[str], penalty: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative term weights and a bias by coordinate descent on L1-penalized log loss.

    Terms co-occur in toxic texts, so a plain fit would give weight to only a subset of them. All
    strong indicators therefore share a base weight in addition to their individual weights.
    ``class_weights`` correct for sampling so that scores are calibrated to the full corpus.
    """
    labels = examples["toxic"].to_numpy().astype(int)
    sample_weights = class_weights[labels]
    matches = examples["hits"].combine_chunks()
    flat_indices = (
        matches.flatten().to_numpy().astype(np.int64) * len(labels)
        + matches.value_parent_indices()
    )
    flat_indices, match_counts = np.unique(flat_indices, return_counts=True)
    term_ids, row_ids = np.divmod(flat_indices, len(labels))
    feature_values = (
        match_counts / _length_scale(examples["n_words"].to_numpy())[row_ids]
    )
    split_points = np.searchsorted(term_ids, np.arange(1, len(terms)))
    columns = list(
        zip(np.split(row_ids, split_points), np.split(feature_values, split_points))
    )

    base_rate = labels.mean()
    is_strong = np.array(
        [
            _is_strong_indicator(term, labels[rows], base_rate)
            for term, (rows, _) in zip(terms, columns)
        ]
    )
    shared_feature = np.bincount(
        row_ids, feature_values * is_strong[term_ids], len(labels)
    )
    columns.insert(
        0, (np.flatnonzero(shared_feature), shared_feature[shared_feature > 0])
    )
    weights, bias, log_odds = np.zeros(len(columns)), 0.0, np.zeros(len(labels))

    def newton_step(rows: np.ndarray, values: np.ndarray, l1_penalty: float) -> float:
        probs = _sigmoid(log_odds[rows])
        gradient = (sample_weights[rows] * (labels[rows] - probs)) @ values - l1_penalty
        curvature = (sample_weights[rows] * probs * (1 - probs)) @ values**2 + 1e-12
        max_step = 2 / values.mean() if len(values) else 0
        return float(np.clip(gradient / curvature, -max_step, max_step))

    for _ in range(_FIT_ITERATIONS):
        step = newton_step(np.arange(len(labels)), np.ones(len(labels)), 0)
        bias += step
        log_odds += step
        for feature_idx, (rows, values) in enumerate(columns):
            step = max(newton_step(rows, values, penalty), -weights[feature_idx])
            weights[feature_idx] += step
            log_odds[rows] += step * values
    return weights[0] * is_strong + weights[1:], bias
