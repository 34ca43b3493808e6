"""Test cross-parsing and its language predictions against a substring search reference."""

import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pathcast.llm.language_id import fit_language_model, build_suffix_automaton
from tests.llm.corpus import EDGE_CASE_ROWS, documents, outputs, generate_text


def normal(text):
    return re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())


def reference_code_length(text, sample):
    n_phrases, start = 0, 0
    for end in range(len(text)):
        if end == 0 or text[start : end + 1] not in sample:
            n_phrases, start = n_phrases + 1, end
    return n_phrases * math.log2(256 * len(sample))


@given(st.text("abc", max_size=30), st.text("abc", max_size=6))
def test_suffix_automaton_accepts_exactly_the_substrings(text, phrase):
    transitions = build_suffix_automaton(text.encode())
    state = 0
    for symbol in phrase.encode():
        state = None if state is None else transitions[state].get(symbol)
    assert (state is not None) == (phrase in text)
    assert len(transitions) <= 2 * len(text) + 1


def test_predictions_match_greedy_parsing_reference(spark):
    samples = {
        "aa": generate_text(1, 60),
        "bb": generate_text(2, 150, "ba ce жи ло ün"),
        "cc": generate_text(1, 60),
    }
    train_rows = [(n, text, lang) for n, (lang, text) in enumerate(samples.items())]
    train_rows += [
        (7, "12 ?", "dd"),
        (8, None, "ee"),
        (9, "unlabelled", None),
        train_rows[0],
    ]
    model = fit_language_model(documents(spark, train_rows))

    mixed_rows = [
        (n, generate_text(n, n, "ba ce di ЖИ 7, x"), "misleading") for n in range(1, 60)
    ]
    bilingual_row = (60, f"{generate_text(3, 300)} {generate_text(4, 900, 'жи ло ün')}")
    rows = [*mixed_rows, bilingual_row, *EDGE_CASE_ROWS]
    predictions = outputs(
        model.predict(documents(spark, rows)), "text", "lang_pred", "score"
    )
    assert predictions.total() == len(rows)
    for _, text, lang, score in predictions:
        if not any(map(str.isalpha, text or "")):
            assert (lang, score) == ("und", 0)
        elif "İ" not in text:
            costs = {
                name: reference_code_length(normal(text), normal(sample))
                for name, sample in samples.items()
            }
            assert lang == min(costs, key=costs.get)
            excess = (
                (cost - costs[lang]) / len(normal(text)) for cost in costs.values()
            )
            assert 1 / score == pytest.approx(
                sum(2**-bits_per_byte for bits_per_byte in excess)
            )
    assert (*bilingual_row, "bb") in {row[:3] for row in predictions}


def test_match_can_span_multiple_blocks(spark):
    verbatim = generate_text("verbatim", 400)[:1024]
    fragmented = "x".join(
        verbatim[start : start + 256] for start in range(0, 1024, 256)
    )
    samples = {
        "aa": f"{generate_text(5, 300)} {verbatim} {'z' * 700}",
        "bb": fragmented,
    }
    model = fit_language_model(
        documents(spark, [(0, text, lang) for lang, text in samples.items()])
    )
    docs = documents(spark, [(1, verbatim), (2, "z" * 9000)]).selectExpr(
        "*", "'mine' AS score"
    )
    predictions = outputs(
        model.predict(docs, score="sure"), "text", "lang_pred", "sure", "score"
    )
    for _, text, lang, confidence, score in predictions:
        best_cost, other_cost = (
            reference_code_length(normal(text), normal(sample))
            for sample in samples.values()
        )
        assert (lang, score) == ("aa", "mine")
        assert 1 / confidence - 1 == pytest.approx(
            2 ** ((best_cost - other_cost) / len(text))
        )


def test_empty_inputs(spark):
    model = fit_language_model(documents(spark, []))
    assert model.predict(documents(spark, [])).collect() == []
    assert set(outputs(model.predict(documents(spark, [(1, "a")])), "lang_pred")) == {
        (1, "und")
    }


def test_every_language_is_sampled_despite_null_ids_and_duplicates(spark):
    distinct = [(None, generate_text(n, 8), "xx") for n in range(300)] + [
        (7, "zwy zwy wyz", "yy")
    ]
    duplicates = distinct[:1] * 3000 + distinct[-1:] * 3000
    baseline, with_duplicates = (
        fit_language_model(documents(spark, rows), 5)
        for rows in (distinct, distinct + duplicates)
    )
    assert with_duplicates.automata["lang"].to_pylist() == ["xx", "yy"]
    assert with_duplicates == baseline
