"""Language identification of web pages by Bayesian fusion of four signals.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(suffix | language)
                           * P(language | host)

The text model is fitted on labelled documents. The reliability of markup and domain suffixes, and
each host's language distribution, are estimated from the input pages.
"""

from __future__ import annotations

import html
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftally.llm.blocks import (
    TokenizedTexts,
    build_translation_table,
    iter_text_blocks,
)
from shelftally.llm.corpus import TEXT_SQL, map_batches, map_texts
from shelftally.operators.joins import join_skewed
from shelftally.storage.scratch import materialize, temporary_folder

UNDETERMINED = "und"
# Given the fixed number of features, this caps the broadcast model at 64 MB.
MAX_LANGUAGES = 256

# Country-code TLDs whose sites mostly use a single language.
SUFFIX_LANGUAGES = {
    **dict.fromkeys(("uk", "us", "au", "nz", "ie"), "en"),
    **dict.fromkeys(("de", "at"), "de"),
    **dict.fromkeys(("es", "mx", "ar", "cl", "pe"), "es"),
    **dict.fromkeys(("pt", "br"), "pt"),
    **{
        suffix: suffix
        for suffix in ("fr", "it", "nl", "pl", "ru", "fi", "hu", "ro", "tr")
    },
    **{
        "se": "sv",
        "dk": "da",
        "cz": "cs",
        "gr": "el",
        "jp": "ja",
        "kr": "ko",
        "cn": "zh",
    },
}

_FEATURE_BITS = 16
_LETTERS = build_translation_table(rb"[a-z\x80-\xFF]")
# Overlapping trigrams are highly correlated, so each counts as this fraction of an observation.
_TRIGRAM_WEIGHT = 0.2
# Upper bound on the estimated reliability of the markup and suffix signals.
_MAX_RELIABILITY = 0.99

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
)
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_META_LANG_PATTERN = r"""(?i)<meta\b[^<>]*?content-language["'\s]+content\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:.\s])"
)
_DOMAIN_PATTERN = r"([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)(?=\...$))?\.[^.]+)$"


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of hashed byte trigrams, with one row per entry in ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_text_model(docs: DataFrame, smoothing: float = 0.001) -> TextModel:
    """Fit a trigram model of ``text`` for each ``lang``, pre-aggregating counts in each task.

    Each language's distribution is mixed with a uniform distribution of weight ``smoothing``. Rows
    without a language or without letters are ignored. Duplicate rows are counted each time.
    """
    labelled_df = docs.selectExpr(
        "lower(trim(lang)) AS lang", f"{TEXT_SQL} AS text"
    ).filter("lang <> ''")
    partial_counts_df = map_batches(
        labelled_df, _count_trigrams, "lang string, feature bigint, n bigint"
    )
    counts_df = partial_counts_df.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    languages_df = counts_df.groupBy("lang").agg(
        F.collect_list(F.struct("feature", "n")).alias("cells")
    )
    table = languages_df.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(table) > MAX_LANGUAGES:
        raise ValueError(f"the documents have more than {MAX_LANGUAGES} languages")
    probs = np.zeros((len(table), 1 << _FEATURE_BITS))
    for row, feature_counts in zip(probs, table["cells"]):
        features, counts = (
            field.to_numpy() for field in feature_counts.values.flatten()
        )
        row[features] = counts / counts.sum()
    smoothed_probs = (1 - smoothing) * probs + smoothing / probs.shape[1]
    return TextModel(
        table["lang"].to_pylist(), np.log(smoothed_probs, dtype=np.float32)
    )


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
    prior_pages: float = 5.0,
) -> DataFrame:
    """Predict the most likely language for each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``lang``, its ``confidence``, all ``probabilities``, the ``host``, and the
    languages indicated by the text, markup and suffix. A host's prior is the language distribution
    of its other pages, smoothed by ``prior_pages`` towards that of its domain's other hosts, which
    is in turn smoothed towards the global distribution.

    Signals that are null or name a language outside the model are ignored, and a page with no
    signals gets the global distribution. Ties are broken alphabetically, and a model with no
    languages predicts ``und``. Null ids and duplicate rows are preserved.
    """
    if not model.languages:
        model = TextModel([UNDETERMINED], np.zeros((1, 1 << _FEATURE_BITS), np.float32))
    languages = F.lit(model.languages)
    num_languages = len(model.languages)
    signals_df = materialize(_extract_language_signals(pages, model, suffix_languages))
    corpus_stats = signals_df.agg(
        _sum_arrays("votes", num_languages).alias("votes"),
        *(
            _estimate_reliability(signal_col, languages).alias(signal_col)
            for signal_col in ("declared_lang", "suffix_lang")
        ),
    ).first()
    global_prior = F.lit(
        [
            (votes + 1) / (sum(corpus_stats.votes) + num_languages)
            for votes in corpus_stats.votes
        ]
    )

    domain_prior = _leave_one_out_prior(
        "domain_votes", "host_votes", global_prior, prior_pages
    )
    host_prior = F.coalesce(
        _leave_one_out_prior("host_votes", "votes", domain_prior, prior_pages),
        global_prior,
    )
    log_joint = F.zip_with(
        "log_likelihoods",
        host_prior,
        lambda log_likelihood, prior: log_likelihood + F.log(prior),
    )
    for signal_col in ("declared_lang", "suffix_lang"):
        log_joint = _add_signal_log_likelihood(
            log_joint, signal_col, model.languages, corpus_stats[signal_col]
        )
    return (
        join_skewed(
            signals_df,
            _aggregate_host_votes(signals_df, num_languages),
            ["host"],
            salt_by=["page_id", "votes"],
        )
        .withColumn("posterior", _softmax(log_joint))
        .select(
            "page_id",
            _argmax_language("posterior", languages).alias("lang"),
            F.array_max("posterior").alias("confidence"),
            F.map_from_arrays(languages, "posterior").alias("probabilities"),
            "host",
            F.when(
                F.array_max("votes") > 0, _argmax_language("votes", languages)
            ).alias("text_lang"),
            "declared_lang",
            "suffix_lang",
        )
    )


def documents_as_pages(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``source`` as ``url`` and its escaped text as ``html``."""
    escaped_sql = f"replace(replace({TEXT_SQL}, '&', '&amp;'), '<', '&lt;')"
    return docs.selectExpr("doc_id", "source AS url", f"{escaped_sql} AS html")


def _extract_language_signals(
    pages: DataFrame, model: TextModel, suffix_languages: Mapping[str, str]
) -> DataFrame:
    """Extract per-page signals. ``votes`` is the text-only posterior, or zeros without text."""
    markup = F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit("")))
    declared_lang = F.coalesce(
        *(
            _extract_or_null(markup, pattern)
            for pattern in (_HTML_LANG_PATTERN, _META_LANG_PATTERN)
        )
    )
    parsed_df = pages.select(
        "page_id",
        _extract_or_null(F.lower("url"), _HOST_PATTERN).alias("host"),
        F.lower(declared_lang).alias("declared_lang"),
        F.regexp_replace(markup, _MARKUP_PATTERN, " ").alias("text"),
    )
    broadcast_log_probs = pages.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    schema = "log_likelihoods array<double>, votes array<double>"
    suffix_map = F.create_map(
        *(F.lit(part) for pair in suffix_languages.items() for part in pair)
    )
    suffix_lang = suffix_map.cast("map<string, string>")[
        F.substring_index("host", ".", -1)
    ]
    scored_df = map_texts(parsed_df, partial(_score_texts, broadcast_log_probs), schema)
    return scored_df.withColumn("suffix_lang", suffix_lang)


def _aggregate_host_votes(signals_df: DataFrame, num_languages: int) -> DataFrame:
    """Return one row per host with the vote totals for the host and its domain."""
    with temporary_folder(signals_df.sparkSession) as scratch_dir:
        hosts = signals_df.filter("host IS NOT NULL").groupBy("host")
        hosts = hosts.agg(_sum_arrays("votes", num_languages).alias("host_votes"))
        domain = F.coalesce(_extract_or_null(F.col("host"), _DOMAIN_PATTERN), "host")
        hosts = materialize(hosts.withColumn("domain", domain), scratch_dir)
        domain_votes = _sum_arrays("host_votes", num_languages).alias("domain_votes")
        domains = hosts.groupBy("domain").agg(domain_votes)
        return materialize(
            join_skewed(hosts, domains, ["domain"], salt_by=["host"]).drop("domain")
        )


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def _sum_arrays(array_col: str, length: int) -> Column:
    return F.expr(
        f"array({', '.join(f'coalesce(sum({array_col}[{i}]), 0)' for i in range(length))})"
    )


def _estimate_reliability(signal_col: str, languages: Column) -> Column:
    """Estimate how often a signal agrees with the text, Laplace-smoothed with a 4/5 prior."""
    agreement = F.when(
        F.array_max("votes") > 0,
        F.map_from_arrays(languages, "votes")[F.col(signal_col)],
    )
    return (F.coalesce(F.sum(agreement), F.lit(0)) + 4) / (F.count(agreement) + 5)


def _add_signal_log_likelihood(
    log_joint: Column, signal_col: str, languages: list[str], reliability: float
) -> Column:
    """Add a signal's log-likelihood, assuming its errors are uniform over the other languages."""
    p_correct = min(reliability, _MAX_RELIABILITY)
    log_ratio = float(np.log(p_correct / (1 - p_correct) * max(len(languages) - 1, 1)))
    return F.zip_with(
        log_joint,
        F.lit(languages),
        lambda log_prob, lang: log_prob
        + F.when(lang == F.col(signal_col), log_ratio).otherwise(0.0),
    )


def _leave_one_out_prior(
    group_votes_col: str,
    member_votes_col: str,
    parent_prior: Column,
    prior_pages: float,
) -> Column:
    """Return a group's distribution excluding one member, smoothed towards ``parent_prior``."""
    other_votes = F.zip_with(
        group_votes_col,
        member_votes_col,
        lambda total, member: F.greatest(total - member, F.lit(0.0)),
    )
    return _normalize_weights(
        F.zip_with(
            other_votes, parent_prior, lambda votes, prob: votes + prior_pages * prob
        )
    )


def _normalize_weights(weights: Column) -> Column:
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda total, weight: total + weight,
        lambda total: F.transform(weights, lambda weight: weight / total),
    )


def _softmax(logits: Column) -> Column:
    def stable_softmax(values: Column) -> Column:
        max_values = F.array_repeat(F.array_max(values), F.size(values))
        return _normalize_weights(
            F.zip_with(
                values, max_values, lambda value, max_value: F.exp(value - max_value)
            )
        )

    return F.transform(F.array(logits), stable_softmax)[0]


def _argmax_language(probs_col: str, languages: Column) -> Column:
    return F.element_at(
        languages, F.expr(f"int(array_position({probs_col}, array_max({probs_col})))")
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed byte trigram centred on each letter, and each text's trigram offset."""
    words = TokenizedTexts(pc.utf8_lower(texts), _LETTERS)
    data = np.frombuffer(b" " + words.joined, np.uint8).astype(np.uint32)
    packed = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[data[1:-1] != ord(" ")]
    features = packed * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
    return features, words.at[words.bounds] - words.bounds


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(int)
    for block in iter_text_blocks(batches):
        for lang in pc.unique(block["lang"]):
            features, _ = _hash_trigrams(
                block["text"].filter(pc.equal(block["lang"], lang))
            )
            counts_by_lang[lang.as_py()] += np.bincount(
                features, minlength=1 << _FEATURE_BITS
            )
    for lang, counts in counts_by_lang.items():
        feature_ids = np.flatnonzero(counts)
        columns = {
            "lang": pa.repeat(lang, len(feature_ids)),
            "feature": feature_ids,
            "n": counts[feature_ids],
        }
        yield pa.record_batch(columns)


def _score_texts(table: Broadcast, texts: pa.Array) -> tuple:
    features, offsets = _hash_trigrams(
        pa.array(map(html.unescape, texts.to_pylist()), pa.string())
    )
    has_trigrams = np.diff(offsets) > 0
    log_likelihoods = np.zeros((len(texts), len(table.value)))
    for lang_index, log_probs in enumerate(table.value):
        sums = np.add.reduceat(
            log_probs[features], offsets[:-1][has_trigrams], dtype=np.float64
        )
        log_likelihoods[has_trigrams, lang_index] = _TRIGRAM_WEIGHT * sums
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    return (
        log_likelihoods.tolist(),
        (odds / odds.sum(axis=1, keepdims=True) * has_trigrams[:, None]).tolist(),
    )
