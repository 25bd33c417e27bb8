import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from storescan.llm.language import (
    identify_language,
    filter_by_language,
    fit_language_filters,
)
from storescan.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    SYLLABLES,
    make_df,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def filters(spark):
    rows = [(prose(seed, 300, lang), lang) for lang in SYLLABLES for seed in range(30)]
    rows += [
        (prose("mislabelled", 300, "de"), "en"),
        (None, "de"),
        ("", "en"),
        ("word", None),
    ]
    return fit_language_filters(make_df(spark, "text string, lang string", rows))


def predict_languages(docs_df, filters) -> list[tuple[str, float]]:
    return [
        (row.lang_pred, row.score)
        for row in identify_language(docs_df, filters).collect()
    ]


def extract_ngrams(text: str | None) -> list[str]:
    normalized = re.sub(r"[\W\d_]+", " ", f" {text or ''} ".lower())
    return [
        normalized[i : i + size]
        for size in (3, 5)
        for i in range(len(normalized) - size + 1)
    ]


def build_exact_ngram_sets(counts: dict[str, Counter]) -> dict[str, set[str]]:
    """Build the exact per-language n-gram sets that the filters approximate."""
    totals = {lang: ngrams.total() for lang, ngrams in counts.items()}

    def is_characteristic(lang: str, ngram: str) -> bool:
        max_frequency = max(counts[other][ngram] / totals[other] for other in counts)
        return counts[lang][ngram] / totals[lang] >= max(5e-6, 0.1 * max_frequency)

    return {
        lang: {ngram for ngram in counts[lang] if is_characteristic(lang, ngram)}
        for lang in counts
    }


def test_sample_predictions_match_exact_ngram_sets(spark, sample_dir):
    rows = document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir), "doc_id"
    )
    rows = rows.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97

    counts = defaultdict(Counter)
    for lang, text in {
        (row.lang, row.text) for row in rows if row.lang and not row.held_out
    }:
        counts[lang].update(extract_ngrams(text))
    exact_sets = build_exact_ngram_sets(counts)
    for row in rows:
        ngrams = extract_ngrams(row.text) or [""]
        hit_rates = {
            lang: np.mean([ngram in ngram_set for ngram in ngrams])
            for lang, ngram_set in exact_sets.items()
        }
        assert row.score == pytest.approx(max(hit_rates.values()), abs=0.02)
        assert hit_rates.get(row.lang_pred, 0) == pytest.approx(
            max(hit_rates.values()), abs=0.02
        )


def test_texts_without_letters_are_undetermined(documents, filters):
    assert (
        predict_languages(documents(None, "", "12 + 3", "\u0301"), filters)
        == [("und", 0.0)] * 4
    )


def test_unknown_script_falls_back_to_most_common_language(documents, filters):
    assert predict_languages(documents("日本語の文章"), filters) == [("en", 0.0)]


def test_prediction_uses_full_text_and_ignores_case_and_adjacent_rows(
    documents, filters
):
    mostly_german = prose("a", 20_000) + " " + prose("b", 40_000, "de")
    russian = prose("c", 20, "ru")
    predictions = predict_languages(
        documents(russian, mostly_german, russian.upper()).coalesce(1), filters
    )
    assert [lang for lang, _ in predictions] == ["ru", "de", "ru"]
    assert predictions[0] == predictions[2]


def test_scores_are_corrected_for_false_positives(documents, filters):
    noise = np.random.default_rng(1).random(len(filters.masks)) < 0.7
    noisy_filters = replace(
        filters, masks=filters.masks | noise.astype(np.uint8)[:, None]
    )
    assert noisy_filters.false_positive_rates[0] > 0.3
    unknown_text = " ".join(chr(0x4E00 + n) + chr(0x5E00 + n) for n in range(4000))
    ((lang, score),) = predict_languages(
        documents(unknown_text + " " + prose("d", 400, "ru")), noisy_filters
    )
    assert lang == "ru"
    assert score < 0.3


def test_fits_all_languages_or_raises_when_over_size_limit(documents, monkeypatch):
    scripts = {
        f"l{n}": "".join(chr(0x4E00 + 9 * n + k) for k in range(9)) for n in range(300)
    }
    docs_df = documents(
        *({"text": text, "lang": lang} for lang, text in scripts.items())
    ).coalesce(1)
    assert [
        lang for lang, _ in predict_languages(docs_df, fit_language_filters(docs_df))
    ] == list(scripts)
    monkeypatch.setattr("storescan.llm.language.MOST_FILTER_BYTES", 32 << 20)
    with pytest.raises(ValueError, match="more than 256 languages"):
        fit_language_filters(docs_df)


def test_filter_without_labels_warns_and_keeps_texts_with_letters(documents, caplog):
    docs_df = documents(
        *({"text": text, "lang": None} for text in ("word", "12", None))
    )
    assert filter_by_language(
        docs_df, fit_language_filters(docs_df)
    ).collect() == docs_df.take(1)
    assert "No document names its language" in caplog.text


def test_filter_preserves_rows_and_does_not_shuffle(documents, filters):
    valid_doc = {"doc_id": None, "text": prose("e", 40), "lang": None}
    docs_df = with_conflicting_columns(
        documents(valid_doc, valid_doc, "qqq xkcd zzzq", None), "score", "verdict"
    )
    filtered_df = filter_by_language(docs_df, filters)
    assert filtered_df.collect() == docs_df.take(2)
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_empty_input(documents, filters):
    assert predict_languages(documents(), filters) == []
    assert predict_languages(documents("word"), fit_language_filters(documents())) == [
        ("und", 0.0)
    ]
