"""Tests for grammar-based toxicity scoring and model fitting. All abusive text is synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pathcast.llm import toxicity
from pathcast.llm.toxicity import ToxicityModel, fit_toxicity
from pathcast.llm.toxicity_grammar import CASCADE, INPUT_SYMBOLS, compile_grammar
from tests.llm.corpus import EDGE_CASE_ROWS, documents, outputs, generate_text
from tests.support import frame

LABELS_DDL = "doc_id bigint, toxic int"
CLAUSE_SCORES = {
    "Idiot": 1,
    "You are an idiot!": 2,
    "you utter moron": 2.5,
    "You aren't an idiot": 0.2,
    "No, you are an idiot": 2,
    "She said, you are an idiot": 0.4,
    "She said so. You are an idiot": 2,
    "I will kill you": 3,
    "I'll never hurt you": 0.3,
    "He wrote I will kill you": 0.6,
    "ich werde dich töten": 3,
    "je vais te tuer": 3,
    "te voy a matar": 3,
    "voy a matarte": 3,
    "go kill yourself": 3,
    "Kill yourself": 3,
    "du Idiot": 2,
    "no te voy a matar": 0.3,
    "Careful or you could hurt yourself": 0,
    "Kill your old processes": 0,
    "you will beat the record": 0,
    "I will kill the process": 0,
    "These shoes hurt you": 0,
    "an idiotypic oxymoron": 0,
}
GRAMMAR = compile_grammar()


@given(st.lists(st.sampled_from(INPUT_SYMBOLS), min_size=8, max_size=60))
def test_compiled_grammar_matches_transducer_cascade(symbols):
    output_symbols = list(symbols)
    weights = [1.0] * len(symbols)
    for transducer in CASCADE:
        state = 0
        for i, symbol in enumerate(output_symbols):
            output_symbols[i], weight, state = transducer(state, symbol)
            weights[i] *= weight
    state = 0
    for symbol, output_symbol, expected in zip(symbols, output_symbols, weights):
        weight, state = GRAMMAR[state][symbol]
        assert weight == pytest.approx(expected * (output_symbol == "attack"))


def test_clause_scores_account_for_target_negation_and_reported_speech(spark):
    rows = [
        *enumerate(CLAUSE_SCORES),
        (50, f"{generate_text(0, 50_000)}. I will kill you"),
        *EDGE_CASE_ROWS,
    ]
    scored = outputs(
        ToxicityModel().score(documents(spark, rows)), "text", "clauses", "score"
    )
    assert scored.total() == len(rows)
    for doc_id, text, clauses, score in scored:
        expected = CLAUSE_SCORES.get(text, 3 if doc_id == 50 else 0)
        assert sum(weight for _, weight in clauses) == pytest.approx(expected), text
        assert 0 < score < 1 and (score >= 0.5) == (expected >= 1), text


def test_fit_learns_words_and_stems_but_ignores_terms_from_near_duplicates(spark):
    def generate_toxic_text(n):
        return f"{generate_text(n, 40)} snarg. {generate_text(-n, 40)} zorb{generate_text(n, 1)}"

    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 80))
        for n in range(400)
    ]
    rows += [(n, f"{generate_toxic_text(0)} quill {n}") for n in range(400, 500)]
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(100, 500)]
    labels += [(None, 1), (1, None), (901, 0), (902, 1), (907, 0), (907, 0), (7777, 1)]
    model = fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), frame(spark, LABELS_DDL, labels)
    )
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"snarg", "zorb*"}

    held_out_df = documents(spark, [*rows[:100], (600, "quill quill"), (601, None)])
    retained_ids = {doc_id for (doc_id,) in outputs(model.drop_toxic(held_out_df))}
    assert retained_ids == {600, 601, *(n for n in range(100) if n % 5)}


def test_fit_does_not_truncate_significant_terms(spark, monkeypatch):
    candidates = []
    original_explain = toxicity._explain
    monkeypatch.setattr(
        toxicity,
        "_explain",
        lambda *args: candidates.extend(args[0]) or original_explain(*args),
    )
    filler_terms = [
        f"q{generate_text(n, 1)}{generate_text(-n, 1)}" for n in range(1, 1500)
    ]

    def generate_toxic_text(n):
        shuffled = random.Random(n).sample(filler_terms, len(filler_terms))
        return f"{generate_text(n, 30)} snarg snarg" if n < 12 else " ".join(shuffled)

    rows = [
        (n, generate_toxic_text(n) if n < 42 else generate_text(n, 1500))
        for n in range(160)
    ]
    labels = frame(spark, LABELS_DDL, [(n, int(n < 42)) for n in range(160)])
    assert "snarg" in fit_toxicity(documents(spark, rows), labels).insults
    assert len(candidates) > 2000


def test_fit_without_labels_returns_default_model(spark):
    model = fit_toxicity(documents(spark, []), frame(spark, LABELS_DDL, []))
    assert model == ToxicityModel()
    assert model.drop_toxic(documents(spark, [])).collect() == []


def test_duplicate_doc_ids_count_as_one_training_example(spark):
    rows = [
        (n, f"{generate_text(n, 40)} snarg" if n % 5 == 0 else generate_text(n, 40))
        for n in range(200)
    ]
    rows += [(0, f"{generate_text(n, 40)} quill") for n in range(200, 400)]
    labels = frame(spark, LABELS_DDL, [(n, int(n % 5 == 0)) for n in range(200)])
    model = fit_toxicity(documents(spark, rows), labels)
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"snarg"}
