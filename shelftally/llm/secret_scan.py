"""Secret scanning: a broad regex finds candidates and a random forest filters out false positives.

The forest is trained with MLlib and compiled to a single SQL expression, so detection, scoring and
redaction run as one projection of built-in functions, without Python workers or a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftally.llm.corpus import TEXT_SQL, let, sql_text

REDACTED = "[REDACTED]"

_VALUE_CHAR_PATTERN = r"[^\s\x22\x27=:,;&<>]"
_PADDING_PATTERN = r"(?:={1,2}(?![^\s\x22\x27]))?"
_ASSIGNMENT_PATTERN = r"(?:(?:=>?|:) {0,4}[\x22\x27]?|(?i:password|secret|token|key)>)"
_URL_USER_PATTERN = r"//[^\s/:@]{0,40}:"
_SECRET_KEYWORD_PATTERN = (
    "passw|pwd|credential|bearer|(token|secret|key|auth|authorization|basic)s?(?![a-z])"
)
_SECRET_NAME_PATTERN = (
    rf"(?i:pass|{_SECRET_KEYWORD_PATTERN})[\w-]{{0,40}}[\x22\x27\]]{{0,2}}[ \t]{{0,40}}"
)
# Match a single line up to the closing quote. Escaped or doubled quotes are part of the value.
_IN_QUOTES_PATTERN = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\n]|\\.|{quote}{quote}){{8,}}+(?={quote})"
    for quote in (r"\x22", r"\x27")
)
# If several patterns match at one position, the first wins. Each starts with its cheapest check.
_VALUE_PATTERNS = {
    "armoured block": (
        r"-----BEGIN [A-Z ]{1,40}-----(?:[\w\s+/=\\:,.()]++|-(?!-))*+-----END [A-Z ]{1,40}-----"
    ),
    "password in an address": rf"(?<=:)(?<={_URL_USER_PATTERN})[^\s/@]{{4,}}+(?=@)",
    "named value": (
        r"(?=[^ ]{8})"
        rf"(?:(?<![a-z.,] )(?<={_ASSIGNMENT_PATTERN})|(?<=(?i:password) )|(?<=(?i:password) is ))"
        rf"{_VALUE_CHAR_PATTERN}{{8,}}+{_PADDING_PATTERN}"
    ),
    "long run": rf"[A-Za-z0-9][\w+/.-]{{14,}}[\w+/]{_PADDING_PATTERN}",
}
# Require a secret-like name: other quoted values are URLs or prose, where only part may be secret.
_QUOTED_VALUE_PATTERN = rf"(?<=[\x22\x27])(?<={_ASSIGNMENT_PATTERN})(?<={_SECRET_NAME_PATTERN}:?{_ASSIGNMENT_PATTERN})(?:{_IN_QUOTES_PATTERN})"
_WORD_START_PATTERN = r"(?<![\p{L}\p{N}_])"
_CANDIDATE_PART_PATTERN = (
    rf"{_WORD_START_PATTERN}(?:{'|'.join(_VALUE_PATTERNS.values())})"
)
_CANDIDATE_PATTERN = rf"{_WORD_START_PATTERN}(?:{'|'.join([_QUOTED_VALUE_PATTERN, *_VALUE_PATTERNS.values()])})"

# Words common in identifiers and placeholders, followed by character n-grams common in prose.
_DICTIONARY = """
    access account api application change class client config data default dummy environ error
    example factory file get handler here index insert key manager message name object password
    path process replace request response sample secret server service set settings string test
    token type user value with your
    tion ment able ing ion ent and the ver con ter sch ung que ein
    al an ar as at ch de ea ed en er es ha he ie in is it la le ly nd ne nt on or ou ra re se sh st
    te th ti to
""".split()
# Keywords to look for in a candidate's surrounding text and path.
_NON_SECRET_KEYWORD_PATTERN = (
    r"sha\d|md5|hash|checksum|digest|commit|revision|integrity|etag|uuid|\bid\b"
    r"|^base64|^ssh-(rsa|dss|ed)|public"
)
_SAMPLE_KEYWORD_PATTERN = "test|example|sample|dummy|fake|mock|fixture|demo|placeholder"
_CONFIG_PATH_PATTERN = (
    r"config|secret|credential|deploy|\.env|\.ya?ml|\.ini|\.pem|\.properties"
)
# Well-known prefixes of secret keys, and of public values such as public keys and certificates.
_KEY_PREFIX_PATTERN = (
    r"AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|hf_|[sr]k[-_]|xox[abps]-|eyJ"
    r"|//hooks\.[\w.]+/services/|-----BEGIN [A-Z ]*PRIVATE"
)
_PUBLIC_PREFIX_PATTERN = "AAAA[BCE][23]|pk_|-----BEGIN (?![A-Z ]*PRIVATE)"

_DICTIONARY_PATTERN = "|".join(sorted(_DICTIONARY, key=len, reverse=True))
_PREVIOUS_WORD_SQL = r"lower(regexp_extract(before, r'([\w-]*)(?: is)?\W*$'))"
_NEXT_WORD_SQL = r"lower(regexp_extract(after, r'^\W*([\w-]*)'))"
_CONTEXT_CHARS = 48

# Model features, derived from a candidate's ``value``, its ``path`` and the surrounding text.
FEATURES = {
    "length": "length(value)",
    "digit_transitions": r"regexp_count(value, r'\d(?=\p{L})|\p{L}(?=\d)') / length(value)",
    "case_transitions": "regexp_count(value, '[a-z](?=[A-Z])|[A-Z](?=[a-z])') / length(value)",
    "sign_transitions": r"regexp_count(value, r'[\W_]+') / length(value)",
    "repeat_transitions": r"regexp_count(value, r'(.)(?=\1)') / length(value)",
    "digit_share": r"regexp_count(value, r'\d') / length(value)",
    "dictionary_coverage": (
        f"1 - length(regexp_replace(lower(value), '{_DICTIONARY_PATTERN}', '')) / length(value)"
    ),
    "key_start": f"value RLIKE r'^({_KEY_PREFIX_PATTERN})'",
    "public_start": f"value RLIKE r'^({_PUBLIC_PREFIX_PATTERN})'",
    "sample_path": f"lower(path) RLIKE '{_SAMPLE_KEYWORD_PATTERN}'",
    "settings_path": f"lower(path) RLIKE r'{_CONFIG_PATH_PATTERN}'",
    "assigned": rf"before RLIKE r'{_ASSIGNMENT_PATTERN}\z'",
    "in_address": r"startswith(value, '//') OR before RLIKE r'(//\S*|[?&][\w-]+=)\z'",
    "address_password": rf"before RLIKE r'{_URL_USER_PATTERN}\z' AND startswith(after, '@')",
    "secret_word_before": f"last_word RLIKE '{_SECRET_KEYWORD_PATTERN}'",
    "harmless_word_before": f"last_word RLIKE r'{_NON_SECRET_KEYWORD_PATTERN}'",
    "sample_word_nearby": f"last_word || ' ' || {_NEXT_WORD_SQL} RLIKE '{_SAMPLE_KEYWORD_PATTERN}'",
}
_FEATURE_ARRAY_SQL = let(
    {"last_word": _PREVIOUS_WORD_SQL},
    f"array({', '.join(f'double({sql})' for sql in FEATURES.values())})",
)


@dataclass(frozen=True)
class SecretFilter:
    """A trained forest, as SQL for the fraction of trees that classify ``features`` as a secret."""

    votes: str
    threshold: float = 0.5


def fit_secret_filter(
    findings: DataFrame,
    num_trees: int = 25,
    max_depth: int = 9,
    max_findings: int = 100_000,
) -> SecretFilter:
    """Train the forest on findings: ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Uses at most ``max_findings`` rows, sampled by hash. Rows without a value or label are dropped,
    and other nulls are treated as empty strings. Raises ``ValueError`` if no usable rows remain.
    """
    context_exprs = (
        f"coalesce({name}, '') AS {name}" for name in ("before", "after", "path")
    )
    examples = (
        findings.filter("value <> '' AND is_secret IS NOT NULL")
        .selectExpr("value", *context_exprs, "double(is_secret) AS label")
        .orderBy(F.xxhash64("value", "before", "after", "path", "label"))
        .limit(max_findings)
        .select("label", array_to_vector(F.expr(_FEATURE_ARRAY_SQL)).alias("features"))
        .persist()
    )
    try:
        if not examples.count():
            raise ValueError("there is no labelled finding to learn from")
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            minInstancesPerNode=3,
            seed=0,
        )
        lines = map(str.strip, classifier.fit(examples).toDebugString.splitlines())
    finally:
        examples.unpersist()
    nodes = (line for line in lines if line.startswith(("If ", "Predict: ")))
    return SecretFilter(
        f"({' + '.join(_tree_sql(nodes) for _ in range(num_trees))}) / {num_trees}"
    )


def scan_secrets(
    docs: DataFrame, forest: SecretFilter, path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_candidates``, ``n_secrets`` and ``secrets`` (in text order) per row.

    Secrets are reported by character range and score, never by value. The threshold is inclusive.
    ``path`` optionally names the column holding each document's source path. A null text or path
    is treated as empty. Null ids and duplicate rows are preserved.
    """
    end_offsets_sql = _prefix_sums_sql(
        "transform(found, (value, i) -> length(gaps[i]) + length(value))"
    )
    secrets_sql = f"""filter(
        transform(found, (value, i) ->
            struct(ends[i] - length(value) AS start, ends[i] AS stop, scores[i] AS score)),
        candidate -> candidate.score >= {forest.threshold})"""
    report_sql = let(
        {**_scan(forest, path), "ends": end_offsets_sql, "secrets": secrets_sql},
        "struct(size(found) AS n_candidates, size(secrets) AS n_secrets, secrets AS secrets)",
    )
    return docs.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", f"inline(array({report_sql}))"
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretFilter,
    path: str | None = None,
    replacement: str = REDACTED,
) -> DataFrame:
    """Replace each secret that ``scan_secrets`` detects in ``text`` with ``replacement``.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    parts_sql = f"""transform(found, (value, i) ->
        if(scores[i] >= {forest.threshold}, {sql_text(replacement)}, value) || gaps[i + 1])"""
    redacted_sql = f"if(array_max(scores) >= {forest.threshold}, concat_ws('', gaps[0], {parts_sql}), text)"
    return docs.withColumn("text", F.expr(let(_scan(forest, path), redacted_sql)))


def _scan(forest: SecretFilter, path: str | None) -> dict[str, str]:
    """Build SQL bindings for the candidates (``found``), surrounding ``gaps`` and ``scores``.

    A quoted value scores at least as high as any of its parts, so benign words cannot mask a key.
    """
    preceding_text = "concat_ws('', get(gaps, i - 1), get(found, i - 1), gaps[i])"
    is_multipart = rf"right(gaps[i], 1) RLIKE r'[\x22\x27]' AND whole NOT RLIKE r'^{_VALUE_CHAR_PATTERN}++\z'"
    candidate_bindings = {
        "ahead": f"right({preceding_text}, {_CONTEXT_CHARS})",
        "behind": f"left(gaps[i + 1], {_CONTEXT_CHARS})",
        # Prepend '=' in place of the assignment so that the first part can match as a named value.
        "inside": f"if({is_multipart}, '=' || whole, '')",
        "pieces": f"regexp_extract_all(inside, r'{_CANDIDATE_PART_PATTERN}', 0)",
        "joints": f"""transform(split(inside, r'{_CANDIDATE_PART_PATTERN}'), (joint, j) ->
            if(j = 0, ahead || substring(joint, 2), joint) || if(j = size(pieces), behind, ''))""",
    }
    text_before_part = (
        "concat_ws('', get(joints, j - 1), get(pieces, j - 1), joints[j])"
    )
    model_inputs = f"""array(array(ahead, whole, behind)) || transform(pieces, (piece, j) -> array(
        right({text_before_part}, {_CONTEXT_CHARS}),
        piece,
        left(joints[j + 1], {_CONTEXT_CHARS})))"""
    feature_bindings = {
        "before": "reading[0]",
        "value": "reading[1]",
        "after": "reading[2]",
        "features": _FEATURE_ARRAY_SQL,
    }
    scores_sql = f"transform({let(candidate_bindings, model_inputs)}, reading -> {let(feature_bindings, forest.votes)})"
    return {
        "path": f"coalesce(string(`{path}`), '')" if path else "''",
        "body": TEXT_SQL,
        "found": f"regexp_extract_all(body, r'{_CANDIDATE_PATTERN}', 0)",
        "gaps": f"if(size(found) = 0, array(body), split(body, r'{_CANDIDATE_PATTERN}'))",
        "scores": f"transform(found, (whole, i) -> array_max({scores_sql}))",
    }


def _prefix_sums_sql(array_sql: str) -> str:
    """Build SQL for an array's prefix sums by recursive doubling; appending would be quadratic."""
    doubling_sql = """aggregate(
        sequence(0, length(bin(size(numbers))) - 1), numbers,
        (sums, step) -> transform(sums, (own, j) ->
            own + coalesce(get(sums, j - shiftleft(1, step)), 0)))"""
    return let({"numbers": array_sql}, doubling_sql)


def _tree_sql(nodes: Iterator[str]) -> str:
    """Consume the next decision tree from a pre-order node listing and compile it to SQL."""
    node = next(nodes)
    if node.startswith("Predict: "):
        return str(round(float(node.removeprefix("Predict: "))))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", node).groups()
    return f"if(features[{feature}] <= {threshold}D, {_tree_sql(nodes)}, {_tree_sql(nodes)})"
