"""Language identification tests. The pages and URLs in this file are synthetic."""

import pytest
from pyspark.sql import functions as F

from shelftally.llm import queries
from shelftally.llm.language import fit_text_model, identify_languages
from tests.llm.texts import collect_sorted_by_id, read_sample_rows
from tests.support.tables import create_dataframe

PAGES_SCHEMA = "page_id bigint, url string, html string"
ENGLISH = "the weather is fine and the children are playing with their friends " * 5
GERMAN = "das wetter ist schön und die kinder spielen mit ihren freunden " * 5


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("en", ENGLISH),
        ("DE", GERMAN),
        (None, "no label"),
        ("en", None),
        ("fr", "123"),
    ]
    return fit_text_model(create_dataframe(spark, "lang string, text string", rows))


def identify_page_languages(spark, model, pages: list[tuple]) -> list:
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return collect_sorted_by_id(
        identify_languages(create_dataframe(spark, PAGES_SCHEMA, rows), model)
    )


def test_prefers_text_and_falls_back_to_metadata(spark, model):
    hidden_html = f"<script>{ENGLISH * 9}</script><!-- {ENGLISH * 9} -->"
    cases = [
        ("http://a.co.uk/", f'<html lang="en">{hidden_html}<p>{GERMAN}', "de"),
        ("http://b.de/", f'<html lang="de"><p>{ENGLISH}', "en"),
        ("http://c.com/", "<HTML LANG='en-GB'><p>12", "en"),
        ("http://d.com/", '<meta http-equiv="Content-Language" content="en">', "en"),
        ("https://user@E.UK:8080/de", None, "en"),
        ("http://f.at", "", "de"),
    ]
    result = identify_page_languages(spark, model, [case[:2] for case in cases])
    assert [row.lang for row in result] == [case[2] for case in cases]


def test_host_priors_are_smoothed_towards_domain_and_corpus(spark, model, at_scale):
    text_pages = [("http://shop.firma.com/", GERMAN)] * 8 + [
        ("http://news.other.com/", ENGLISH)
    ] * 20
    empty_pages = [
        ("http://shop.firma.com/x", ""),
        ("http://blog.firma.com/", ""),
        (None, None),
    ]
    same_host, same_domain, no_url = identify_page_languages(
        spark, model, empty_pages + text_pages
    )[:3]
    corpus_prior = (8 + 1) / (28 + 2)
    assert no_url.probabilities["de"] == pytest.approx(corpus_prior)
    assert same_domain.probabilities["de"] == pytest.approx(
        (8 + 5 * corpus_prior) / (8 + 5)
    )
    assert same_host.probabilities["de"] == pytest.approx(
        (8 + 5 * corpus_prior) / (8 + 5)
    )
    assert (same_host.lang, same_domain.lang, no_url.lang) == ("de", "de", "en")


def test_host_prior_outweighs_domain_prior(spark, model):
    text_pages = [("http://de.wiki.org/", GERMAN)] * 9 + [
        ("http://en.wiki.org/", ENGLISH)
    ] * 40
    assert (
        identify_page_languages(
            spark, model, [("http://de.wiki.org/new", None), *text_pages]
        )[0].lang
        == "de"
    )


def test_tie_returns_first_language_and_empty_model_returns_undetermined(spark, model):
    (tied_row,) = identify_page_languages(spark, model, [(None, None)])
    assert (tied_row.lang, tied_row.confidence, tied_row.text_lang) == ("de", 0.5, None)
    empty_model = fit_text_model(
        create_dataframe(spark, "lang string, text string", [])
    )
    assert (
        identify_page_languages(spark, empty_model, [("http://a.de", GERMAN)])[0].lang
        == "und"
    )


def test_text_only_accuracy_on_held_out_documents(spark, small_data):
    docs_df = queries.read_table(spark, small_data, "documents")
    is_held_out = F.crc32("text") % 5 == 0
    pages_df = docs_df.filter(is_held_out).selectExpr(
        "lang AS page_id", "'' AS url", "text AS html"
    )
    result_df = identify_languages(
        pages_df, fit_text_model(docs_df.filter(~is_held_out))
    )
    assert result_df.selectExpr("avg(int(lang = page_id))").first()[0] >= 0.95


def test_accuracy_on_sample_pages_and_documents(spark, small_data):
    urls = dict(read_sample_rows(small_data, "pages", "page_id", "url"))
    labels = dict(read_sample_rows(small_data, "documents", "doc_id", "lang"))
    result = queries.languages(spark, small_data).collect()
    page_matches = [
        f"/{row.lang}/" in urls[row.page_id] for row in result if row.doc_id is None
    ]
    doc_matches = [
        row.lang == labels[row.doc_id] for row in result if row.page_id is None
    ]
    assert (len(page_matches), len(doc_matches)) == (len(urls), len(labels))
    assert sum(page_matches) >= 0.98 * len(page_matches) and sum(
        doc_matches
    ) >= 0.95 * len(doc_matches)
