"""Test contamination detection on verbatim, reformatted and reparameterised copies of synthetic benchmark items."""

import re

import pytest

from tests.llm.corpus import make_documents_df, collect_ordered_by_id, generate_text
from tests.support import values
from tillroll.llm import decontamination, queries
from tillroll.llm.decontamination import drop_contaminated, find_contamination
from tillroll.sources.scratch import create_small_df

QUESTION_TEMPLATE = (
    "{} buys {} apples at the market and walks {} {} home, where {} gives half of them to {}. "
    "How many apples does {} have left?"
)
ORIGINAL = QUESTION_TEMPLATE.format("Tom", 12, 3, "miles", "Tom", "Mary", "Tom")
ITEMS = [
    (7, ORIGINAL),
    (3, ORIGINAL),
    (4, generate_text("item", 60)),
    (5, "which gas makes soda fizz?"),
    (6, "is it so"),
    (9, "小明有3个苹果，吃了1个，还剩几个？"),
    (10, "wie groß ist die straße bei 5% steigung?"),
    (8, " ".join(map(str, range(30)))),
]
CLEAN = (None, False)

CASES = {
    ORIGINAL: (3, False),
    ORIGINAL.upper(): (3, False),
    ORIGINAL.lower().replace(" ", "\n").replace(",", ""): (3, False),
    QUESTION_TEMPLATE.format("Aiko", "1,500", "seven", "km", "Aiko", "Jonas", "Aiko"): (
        3,
        True,
    ),
    QUESTION_TEMPLATE.format("Aiko", 8, 2, "km", "Jonas", "Lena", "Omar"): CLEAN,
    QUESTION_TEMPLATE.format("Aiko", 8, 2, "km", "Aiko", "Aiko", "Aiko"): CLEAN,
    "Tom buys 12 apples at the market and goes to bed.": CLEAN,
    generate_text("item", 13): (4, False),
    generate_text("item", 12): CLEAN,
    "Which gas makes soda fizz": (5, False),
    "which gas makes soda": CLEAN,
    "is it so": CLEAN,
    "小明有１２个苹果,吃了5个,还剩几个?": (9, True),
    "WIE GROSS IST DIE STRASSE BEI 7,5 percent STEIGUNG": (10, True),
    " ".join(map(str, range(100, 140))): CLEAN,
}


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_detects_items_with_consistent_slot_values(request, session):
    spark = request.getfixturevalue(session)
    texts = [
        f"{generate_text(i, 5000 * i)} xx {passage} yy {generate_text(-i, 30)}"
        for i, passage in enumerate(CASES)
    ]
    docs = make_documents_df(spark, texts)
    actual = collect_ordered_by_id(
        find_contamination(docs, make_benchmark_df(spark, ITEMS)),
        "item_id",
        "reparameterised",
    )
    assert dict(zip(CASES, actual, strict=True)) == CASES


def test_detects_verbatim_overlap_despite_inconsistent_slot(spark):
    template = f"{generate_text('first', 20)} 3 {generate_text('second', 20)} {{}} {generate_text('third', 20)}"
    result_df = find_contamination(
        make_documents_df(spark, [template.format(4)]),
        make_benchmark_df(spark, [(1, template.format(3))]),
    )
    assert values(result_df, "contaminated", "matched_tokens", "reparameterised") == [
        (True, 61, False)
    ]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_detects_verbatim_and_reparameterised_slot_heavy_items(request, session):
    spark = request.getfixturevalue(session)
    median_question = "What is the median of 12, 15, 18, 22, 27, 31, 35, 40 and 44?"
    percent_question = "What is 15% of $80?"
    number_sequence = " ".join(map(str, range(30)))
    weight_template = "{} has {} kg, {} has {} kg, {} has {} kg, {} has {} kg."
    prime_template = "{}: which of these is prime?"
    items = [
        median_question,
        percent_question,
        number_sequence,
        weight_template.format("Tom", 3, "Mary", 4, "Omar", 5, "Tom", 6),
    ]
    items += [prime_template.format(list(range(50, 70))), "Capital City Of New Zealand"]
    no_match = (None, 0, False)
    cases = {
        median_question: (0, 15, False),
        median_question.upper(): (0, 15, False),
        "What is the median of 3, 5, 8, 13, 21, 34, 55, 89 and 144?": (0, 15, True),
        "What is the median of 3, 5, 8, 13 or more?": no_match,
        "Buses run on lines 3, 5, 8, 13, 21, 34, 55, 89 and 144.": no_match,
        percent_question: (1, 7, False),
        "What is 20% of €50?": (1, 7, True),
        "It was 15% of $80.": no_match,
        number_sequence: (2, 30, False),
        str(list(range(5, 18))): (2, 13, False),
        str([*range(5, 17), *range(100, 120)]): no_match,
        items[3].lower(): (3, 16, False),
        weight_template.format("Aiko", 9, "Lena", 8, "Jonas", 7, "Aiko", 2): (
            3,
            16,
            True,
        ),
        weight_template.format("Aiko", 9, "Lena", 8, "Jonas", 7, "Ines", 2): no_match,
        items[4]: (4, 25, False),
        prime_template.format(list(range(200, 900))): (4, 25, True),
        "capital city of New Zealand": (5, 5, False),
        "Lena Berg of South Harbour": no_match,
    }
    texts = [
        f"{generate_text(i, 40)} xx {passage} yy {generate_text(-i, 30)}"
        for i, passage in enumerate(cases)
    ]
    docs = make_documents_df(spark, texts)
    items = make_benchmark_df(spark, enumerate(items))
    actual = collect_ordered_by_id(
        find_contamination(docs, items), "item_id", "matched_tokens", "reparameterised"
    )
    assert dict(zip(cases, actual, strict=True)) == cases
    clean_texts = [
        text
        for text, expected in zip(texts, cases.values(), strict=True)
        if expected == no_match
    ]
    assert collect_ordered_by_id(drop_contaminated(docs, items), "text") == clean_texts


def test_detects_matching_prefix_despite_inconsistent_number_sequence(spark):
    template = "{} rolls a die for {} minutes and then asks {} for the mean of {}"
    item = template.format("Tom", 10, "Mary", [1, 2, 3, 4, 5, 5, 5, 5])
    variant = template.format("Aiko", 20, "Lena", [6, 5, 4, 3, 2, 1, 2, 1])
    result_df = find_contamination(
        make_documents_df(spark, [variant]), make_benchmark_df(spark, [(1, item)])
    )
    assert values(result_df, "contaminated", "matched_tokens", "reparameterised") == [
        (True, 19, True)
    ]


def test_unrelated_number_sequences_produce_no_candidates(spark, monkeypatch):
    row_counts = []
    original_matches = decontamination._matches

    def matches_spy(windows, index):
        row_counts.append((windows.count(), original_matches(windows, index).count()))
        return original_matches(windows, index)

    monkeypatch.setattr(decontamination, "_matches", matches_spy)
    items = [(i, f"what is the sum of {list(range(i, i + 20))}") for i in range(50)]
    docs = make_documents_df(
        spark, [str(list(range(1000 * i, 1000 * i + 500))) for i in range(1, 20)]
    )
    assert not any(
        collect_ordered_by_id(
            find_contamination(docs, make_benchmark_df(spark, items)), "contaminated"
        )
    )
    assert row_counts == [(0, 0)]


def test_singular_and_plural_units_are_equivalent(spark):
    template = "a snail goes on for {} and then for {} more, so what is the sum?"
    slot_values = [("1 day", "5 days"), ("1 foot", "9 feet"), ("1 day", "5 weeks")]
    docs = make_documents_df(spark, [template.format(*pair) for pair in slot_values])
    result_df = find_contamination(
        docs, make_benchmark_df(spark, [(1, template.format("3 hours", "2 hours"))])
    )
    assert collect_ordered_by_id(result_df, "item_id", "reparameterised") == [
        (1, True),
        (1, True),
        CLEAN,
    ]


def test_reports_item_with_most_matched_tokens(spark):
    result_df = find_contamination(
        make_documents_df(spark, [f"{ORIGINAL} {generate_text('item', 40)}"]),
        make_benchmark_df(spark, ITEMS),
    )
    assert values(
        result_df, "contaminated", "n_items", "item_id", "matched_tokens"
    ) == [(True, 2, 4, 40)]


def test_passage_shared_by_many_documents_and_items_is_evaluated_once(
    spark, monkeypatch
):
    excerpt_counts = []
    original_leaks = decontamination._leaks

    def leaks_spy(excerpts, *args):
        excerpt_counts.append(excerpts.select("excerpt").distinct().count())
        return original_leaks(excerpts, *args)

    monkeypatch.setattr(decontamination, "_leaks", leaks_spy)
    items = [
        (item_id, f"{generate_text('story', 20)} {generate_text(item_id, 8)}")
        for item_id in range(300)
    ]
    texts = [
        f"{generate_text(1000 + i, i % 50)} xx {generate_text('story', 20)} yy {i}"
        for i in range(2000)
    ]
    result_df = find_contamination(
        make_documents_df(spark, [*texts, items[5][1]]), make_benchmark_df(spark, items)
    )
    assert collect_ordered_by_id(result_df, "n_items", "item_id", "matched_tokens") == [
        *[(300, 0, 20)] * 2000,
        (300, 5, 28),
    ]
    assert excerpt_counts == [2]


def test_drops_only_contaminated_documents_without_cross_document_matches(spark):
    texts = [ORIGINAL, ORIGINAL, "which gas makes", "soda fizz", None]
    assert (
        collect_ordered_by_id(
            drop_contaminated(
                make_documents_df(spark, texts), make_benchmark_df(spark, ITEMS)
            ),
            "text",
        )
        == texts[2:]
    )
    assert (
        collect_ordered_by_id(
            drop_contaminated(
                make_documents_df(spark, texts), make_benchmark_df(spark, [])
            ),
            "text",
        )
        == texts
    )


def test_sample_data_results_match_brute_force_search(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [
        normalize(row.text)
        for row in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    texts = map(
        normalize,
        collect_ordered_by_id(
            queries.read_table(spark, sample_dir, "documents"), "text"
        ),
    )
    expected = [any(item in text for item in items) for text in texts]
    assert any(expected)
    assert (
        collect_ordered_by_id(
            queries.benchmark_contamination(spark, sample_dir), "contaminated"
        )
        == expected
    )
