"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelftally.llm.corpus import TEXT_SQL, let, sql_text


@dataclass(frozen=True)
class QualityRule:
    """Require ``measure`` to be between ``least * per`` and ``most * per``, inclusive.

    ``measure`` and ``per`` are keys of ``METRICS``. Without ``per``, the thresholds are absolute.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", least=3, most=12),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", most=0.4),
    QualityRule("stop_words", "n_stop_words", "n_words", least=0.04),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)

# Common English, German, French and Spanish stop words, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las los no para por se su una y
    """.split())

# Metrics available to rules, as SQL over the names bound by ``_INTERMEDIATE_EXPRS``.
METRICS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": "regexp_count(body, '[#*$%&|<>]')",
    "n_capitals": r"regexp_count(body, r'\p{Lu}')",
    "n_stop_words": "size(stop_words)",
    "n_lines": "size(lines)",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_bullet_lines": r"size(filter(lines, line -> line RLIKE r'^\s*[-*•‣◦]\s'))",
    "n_ellipsis_lines": r"size(filter(lines, line -> right(line, 8) RLIKE r'(\.\.\.|…)\s*$'))",
    "n_repeat_words": """aggregate(
        transform(repeats, (place, i) -> least(3, place - get(repeats, i - 1))),
        0, (total, added) -> total + added)""",
}

# Find repeated word trigrams by sorting, which is O(n log n) for any text. Sorting integers that
# pack each trigram's hash (high bits) and position leaves only a few candidates to compare as text.
_INTERMEDIATE_EXPRS = {
    "body": TEXT_SQL,
    "words": r"array_remove(split(body, r'[\x20\x09-\x0D]'), '')",
    "lines": r"filter(split(body, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')",
    "hashed": """sort_array(transform(
        slice(words, 1, greatest(size(words) - 2, 0)),
        (word, i) -> shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 32) | i))""",
    "suspects": """transform(
        filter(hashed, (entry, i) ->
            shiftright(entry ^ get(hashed, i - 1), 32) = 0
            OR shiftright(entry ^ get(hashed, i + 1), 32) = 0),
        entry -> int(entry & 2147483647))""",
    "spelt": """sort_array(transform(suspects, place ->
        struct(concat_ws(' ', words[place], words[place + 1], words[place + 2]) AS phrase, place)))
    """,
    "repeats": """sort_array(filter(spelt, (entry, i) ->
        entry.phrase IN (get(spelt, i - 1).phrase, get(spelt, i + 1).phrase)).place)""",
}


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all ``METRICS``, the ``failed_rules`` names and ``kept`` for each row.

    Words are split on ASCII whitespace, and blank lines are not counted. Null or empty text scores
    zero on every metric, so it fails only absolute minimums. Thresholds are inclusive. Rows are
    evaluated independently, so null ids and duplicate rows are preserved.
    """
    assessment_sql = _verdict(rules, stop_words)
    return docs.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", f"inline(array({assessment_sql}))"
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns and without a shuffle."""
    return docs.filter(f"{_verdict(rules, stop_words)}.kept")


def _verdict(rules: Sequence[QualityRule], stop_words: Collection[str]) -> str:
    stop_words_sql = ", ".join(map(sql_text, ["", *sorted(stop_words)]))
    metrics_sql = ", ".join(f"bigint({sql}) AS {name}" for name, sql in METRICS.items())
    failure_exprs = [
        f"if({_rule_to_sql(rule)}, NULL, {sql_text(rule.name)})" for rule in rules
    ]
    bindings = {
        **_INTERMEDIATE_EXPRS,
        "stop_words": f"filter(words, word -> lower(word) IN ({stop_words_sql}))",
        "measured": f"struct({metrics_sql})",
        "failed": f"array_compact(array({', '.join(['string(NULL)', *failure_exprs])}))",
    }
    fields = ", ".join(f"measured.{name} AS {name}" for name in METRICS)
    return let(
        bindings, f"struct({fields}, failed AS failed_rules, size(failed) = 0 AS kept)"
    )


def _rule_to_sql(rule: QualityRule) -> str:
    """Compile a rule to a SQL predicate. Decimal multiplication is exact and avoids division."""
    unknown_metrics = {rule.measure, rule.per} - {None, *METRICS}
    if unknown_metrics:
        raise ValueError(
            f"rule {rule.name} names the unknown measure {unknown_metrics.pop()}"
        )
    multiplier = f"measured.{rule.per}" if rule.per else "1"
    conditions = [
        f"measured.{rule.measure} {comparison} {float(threshold)}BD * {multiplier}"
        for comparison, threshold in ((">=", rule.least), ("<=", rule.most))
        if threshold is not None
    ]
    return " AND ".join(conditions) or "true"
