"""Test repeated substring removal against a brute-force count of every sliding window."""

import hashlib
import random
import re
import string
from collections import Counter

import pytest

from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    collect_ordered_by_id,
    generate_text,
)
from tests.support import override_conf
from tillroll.llm import queries
from tillroll.llm.repeats import PASSAGES_PER_TASK, remove_repeats


def brute_force_remove_repeats(texts, min_length):
    """Yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[i : i + min_length])
        for text in encoded
        for i in range(len(text) - min_length + 1)
    )
    for text in encoded:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if window_counts[hash(text[i : i + min_length])] > 1:
                removal_mask[i : i + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield spans, bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )


def assert_matches_brute_force(spark, texts, min_length):
    actual = collect_ordered_by_id(
        remove_repeats(make_documents_df(spark, texts), min_length),
        "spans",
        "kept_bytes",
    )
    assert actual == list(brute_force_remove_repeats(texts, min_length))
    return actual


@pytest.mark.parametrize(
    ("length", "alphabet"), [(2, string.printable[:40]), (9, "abé"), (14, "ab")]
)
def test_random_texts_from_small_alphabet_match_brute_force(spark, length, alphabet):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 12 * length)))
        for _ in range(100)
    ]
    actual = assert_matches_brute_force(spark, texts, length)
    assert sum(bool(spans) and bool(kept_bytes) for spans, kept_bytes in actual) > 30


def test_near_threshold_passages_duplicates_and_periodic_texts_match_brute_force(
    strained,
):
    rng = random.Random(1)
    shared = generate_text("shared", 3000)
    base = generate_text("base", 300)
    excerpts = [
        shared[(start := rng.randrange(6000)) : start + rng.randint(150, 420)]
        for _ in range(80)
    ]
    texts = [
        *(
            f"{generate_text(i, 30)}{excerpt}{generate_text(-i, i % 3 * 20)}"
            for i, excerpt in enumerate(excerpts)
        ),
        *(replace_random_words(base, seed, 4) for seed in range(12)),
        *[generate_text("copy", 90)] * 3,
        *["too short to count"] * 2,
        generate_text("copy", 60) + " and then it differs",
        generate_text("twice", 50) + " | " + generate_text("twice", 50),
        *("a" * 200, "b" * 201, "cd" * 400, "\0" * 199 + "e", "f" + "\0" * 199),
    ]
    with override_conf(strained, {PASSAGES_PER_TASK.key: "2"}):
        assert_matches_brute_force(strained, texts, 200)


def test_repeat_must_reach_min_length_within_one_document(spark):
    first, second = (hashlib.shake_128(seed).hexdigest(100) for seed in (b"1", b"2"))
    texts = [
        f"<{first}>",
        f"[{first}]",
        f"<{second}>",
        f"[{second[:199]}]",
        second[:100],
        second[100:],
    ]
    actual = collect_ordered_by_id(
        remove_repeats(make_documents_df(spark, texts)), "kept_text", "n_removed"
    )
    assert actual == [("<>", 200), ("[]", 200), *((text, 0) for text in texts[2:])]


def test_splitting_multibyte_character_leaves_valid_text(spark):
    actual = collect_ordered_by_id(
        remove_repeats(make_documents_df(spark, ["abcdefé", "abcdefè"]), 5),
        "kept_bytes",
        "kept_text",
    )
    assert actual == [(b"\xa9", "\ufffd"), (b"\xa8", "\ufffd")]


def test_sample_matches_brute_force(spark, sample_dir):
    texts = collect_ordered_by_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, brute_force_remove_repeats(texts, 200), strict=True
        )
    ]
    result_df = queries.repeat_removal(spark, sample_dir)
    assert (
        collect_ordered_by_id(
            result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )
