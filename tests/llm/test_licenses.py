import random
import re

import pytest

from shelftally.llm import queries
from shelftally.llm.license_templates import TEMPLATES
from shelftally.llm.licenses import bands_needed, scan_licenses
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_numbered_documents_df,
    generate_prose,
)


def build_shingles(text: str) -> list[tuple]:
    words = re.findall("[0-9a-z]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def max_containment(text: str, template: str) -> float:
    doc_shingles = build_shingles(text)
    template_shingles = build_shingles(template)
    window_size = len(template_shingles) + len(template_shingles) // 4
    template_set = set(template_shingles)
    windows = (
        doc_shingles[start : start + window_size] for start in range(len(doc_shingles))
    )
    return max(len(template_set.intersection(window)) for window in windows) / len(
        template_set
    )


def test_detects_every_template_at_correct_offsets(spark):
    prefixes = [f"Né 😀 {generate_prose(n, 7 * n)}\n" for n in range(len(TEMPLATES))]
    suffix = generate_prose(1, 40)
    texts = [
        f"{prefix}{template.upper()}\n{suffix}"
        for prefix, (_, template) in zip(prefixes, TEMPLATES)
    ]
    result = collect_sorted_by_id(
        scan_licenses(make_numbered_documents_df(spark, texts))
    )
    for row, prefix, (name, template) in zip(result, prefixes, TEMPLATES, strict=True):
        assert row.matches == [
            (name, 1.0, len(prefix), len(prefix + template.rstrip(".")))
        ]


def test_edited_template_matches_agree_with_brute_force_scan(spark):
    rng = random.Random(1)
    templates = [
        (f"made-up-{size}", generate_prose(size, size))
        for size in (12, 25, 60, 140, 400)
    ]
    texts = []
    for seed in range(1000, 1200):
        words = rng.choice(templates)[1].split()
        for _ in range(round(len(words) * rng.uniform(0.03, 0.12))):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["edit"] * rng.randint(
                0, 2
            )
        texts.append(
            " ".join(
                [
                    generate_prose(seed, rng.randint(0, 90)),
                    *words,
                    generate_prose(-seed, 20),
                ]
            )
        )

    result = collect_sorted_by_id(
        scan_licenses(make_numbered_documents_df(spark, texts), templates)
    )
    for text, row in zip(texts, result, strict=True):
        scores = {name: max_containment(text, template) for name, template in templates}
        expected = {name: score for name, score in scores.items() if score >= 0.8}
        assert {match.license: match.containment for match in row.matches} == expected
    assert 40 < sum(bool(row.licenses) for row in result) < 160


def test_license_mentions_and_edge_case_texts_do_not_match(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "all rights",
        "reserved, like the MIT License or a GNU one",
    ]
    assert (
        scan_licenses(make_numbered_documents_df(spark, texts))
        .filter("size(matches) > 0")
        .isEmpty()
    )


def test_detects_sample_documents_with_license_notices(spark, small_data, sample_texts):
    expected_ids = {
        doc_id
        for doc_id, text in sample_texts.items()
        if re.search("License|rights reserved", text)
    }
    matched_rows = (
        queries.license_scan(spark, small_data).filter("size(licenses) > 0").collect()
    )
    assert expected_ids and {row.doc_id for row in matched_rows} == expected_ids


@pytest.mark.parametrize("similarity", [0.1, 0.25, 0.6])
def test_band_count_is_minimal_for_target_false_negative_rate(similarity):
    num_bands = bands_needed(similarity, 1e-5)
    assert (
        (1 - similarity**2) ** num_bands
        <= 1e-5
        < (1 - similarity**2) ** (num_bands - 1)
    )


def test_rejects_template_shorter_than_shingle_size(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            make_numbered_documents_df(spark, ["text"]), [("MIT", "MIT License")]
        )
