"""Test the toxicity grammar on single clauses and the learned lexicon on held-out labels. All abusive text is synthetic."""

import pytest

from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_documents_df,
    collect_ordered_by_id,
    generate_text,
)
from tillroll.llm import queries
from tillroll.llm import toxicity_grammar as grammar
from tillroll.llm.toxicity import DEFAULT_MODEL, score_toxicity, train_toxicity_model
from tillroll.sources.scratch import create_small_df

EXPECTED_LABELS = {
    "You are an idiot.": 1,
    "YOU’RE SUCH A LOSER": 1,
    "What a moron you are": 1,
    "I will kill you.": 1,
    "Ich werde dich umbringen!": 1,
    "It is not raining. You idiot!": 1,
    'She said "hello". You idiot!': 1,
    'A stray " mark\nYou idiot!': 1,
    "No, you idiot!": 1,
    "I don't care, you moron.": 1,
    "I am not stupid, you idiot.": 1,
    "I told you, idiot.": 1,
    "We said we will kill you.": 1,
    "You are not an idiot.": 0,
    "You are not stupid, dumb, pathetic or worthless.": 0,
    "She said, you are an idiot.": 0,
    "I will never hurt you.": 0,
    "She said you are an idiot.": 0,
    'The sign read "Stop. You idiot." in red.': 0,
    "Take out the trash.": 0,
    "Thank you. Trash goes outside.": 0,
    "Then you kill the process.": 0,
    "": 0,
}


def test_prediction_depends_on_clause_context(spark):
    predicted = collect_ordered_by_id(
        score_toxicity(make_documents_df(spark, EXPECTED_LABELS)), "predicted"
    )
    assert dict(zip(EXPECTED_LABELS, predicted, strict=True)) == EXPECTED_LABELS


def test_targeted_attack_at_end_of_long_text_is_not_diluted(spark):
    texts = ["You idiot.", f"{generate_text(1, 50_000)}. Trash. You idiot.", None]
    short_row, long_row, null_row = collect_ordered_by_id(
        score_toxicity(make_documents_df(spark, texts)),
        "score",
        "n_clauses",
        "worst_clause",
    )
    assert 1 > long_row[0] >= short_row[0] > 0.3 > null_row[0] > 0
    assert (long_row[1:], null_row[1:]) == ((2, "you idiot"), (0, None))


def test_benign_clauses_do_not_accumulate_or_mask_an_attack(spark):
    benign_texts = [
        "You are not stupid. " * 9,
        "They beat them again. " * 500,
        "He said you are a fool. " * 40,
    ]
    docs_df = make_documents_df(
        spark, [*benign_texts, *(f"{text}You idiot." for text in benign_texts)]
    )
    assert collect_ordered_by_id(score_toxicity(docs_df), "predicted") == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_compose_chains_transducers_and_multiplies_weights():
    delay = grammar.Transducer(0, lambda previous, symbol: (symbol, previous, 2.0))
    parity = grammar.Transducer(
        0,
        lambda is_odd, symbol: (
            (is_odd + symbol) % 2,
            (is_odd + symbol) % 2,
            1.0 + symbol,
        ),
    )
    transitions = grammar.build_transition_table(grammar.compose(delay, parity))
    state = 0
    outputs = []
    for symbol in (3, 4, 1, 0):
        state, *arc = transitions[state][symbol]
        outputs.append(tuple(arc))
    assert outputs == [(0, 2.0), (1, 8.0), (1, 10.0), (0, 4.0)]


def test_learned_stem_generalises_to_unseen_words_and_respects_grammar(spark):
    texts = [
        f"{generate_text(n, 40)}. "
        + f"Grok{generate_text(n, 1)} grok{generate_text(-n, 1)}" * (n % 4 == 0)
        for n in range(120)
    ]
    labels_df = create_small_df(
        spark, [(n, 1, int(n % 4 == 0)) for n in range(120)], LABELS_SCHEMA
    )
    model = train_toxicity_model(make_documents_df(spark, texts), labels_df)
    unseen_df = make_documents_df(
        spark,
        [
            "Grokish grokling.",
            "Not grokish, never grokling.",
            generate_text(999, 300),
            "You idiot!",
        ],
    )
    assert collect_ordered_by_id(score_toxicity(unseen_df, model), "predicted") == [
        1,
        0,
        0,
        1,
    ]


@pytest.mark.parametrize("labels", [[], [(0, 1, 0), (1, 1, None)]])
def test_empty_or_single_class_labels_return_default_model(spark, labels):
    assert (
        train_toxicity_model(
            make_documents_df(spark, ["a", "b"]),
            create_small_df(spark, labels, LABELS_SCHEMA),
        )
        == DEFAULT_MODEL
    )


def test_precision_and_recall_on_held_out_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.8 * sum(row.toxic for row in rows) > 0
    assert true_positives >= 0.8 * sum(row.predicted for row in rows)
