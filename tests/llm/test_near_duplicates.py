"""Test near-duplicate grouping against a brute-force reference, plus unit tests for sketches and union-find."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    replace_random_words,
    collect_ordered_by_id,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, override_conf, run_sql
from tillroll.llm import queries, queries_sql
from tillroll.llm.hashing import RaggedArray
from tillroll.llm.interim import interim_tables
from tillroll.llm.near_duplicates import (
    MEMBERS_PER_BLOCK,
    drop_near_duplicates,
    group_near_duplicates,
)
from tillroll.llm.superminhash import (
    SIGNATURE_LENGTH,
    SimilarityConfig,
    compute_signatures,
)
from tillroll.llm.union_find import LINKS_PER_TASK, find_connected_components
from tillroll.sources.scratch import create_small_df

SIMILARITY = SimilarityConfig(3, 0.85)


def shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))}
        if words
        else set()
    )


def brute_force_groups(texts):
    shingle_sets, groups = list(map(shingles, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and groups[i] != groups[j]
            and 100 * len(left & right) >= 85 * len(left | right)
        ):
            target_group, source_group = sorted((groups[i], groups[j]))
            groups = [
                target_group if group == source_group else group for group in groups
            ]
    return [(len(shingle_sets[i]), group, group == i) for i, group in enumerate(groups)]


@pytest.fixture(scope="module")
def texts():
    base = generate_text("base", 120)
    chain = [generate_text("chain", 150)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 3))
    numbered_words = [f"w{i}" for i in range(22)]
    corpus = [
        *(replace_random_words(base, seed, 1 + seed % 5) for seed in range(150)),
        *chain,
        *(
            f"{generate_text('shared', 100)} {generate_text(seed, 14)}"
            for seed in range(40)
        ),
        *[generate_text("copy", 30)] * 20,
        *(
            " ".join(numbered_words),
            " ".join(numbered_words[:19]),
            " ".join(numbered_words[4:]),
        ),
        *(
            None,
            "",
            " ",
            "One",
            "one\n",
            "É",
            "é",
            "a b",
            "A\tB",
            "a b a b a",
            "b a b a",
        ),
    ]
    random.Random(1).shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "conf",
    [{}, {MEMBERS_PER_BLOCK.key: "2", LINKS_PER_TASK.key: "150"}],
    ids=["whole", "split"],
)
def test_groups_match_brute_force(strained, texts, conf):
    with override_conf(strained, conf):
        grouped_df = group_near_duplicates(
            make_documents_df(strained, texts), SIMILARITY
        )
        assert collect_ordered_by_id(
            grouped_df, "n_shingles", "component_id", "kept"
        ) == brute_force_groups(texts)


def test_second_pass_alone_finds_all_links(spark, texts, monkeypatch):
    monkeypatch.setattr(
        "tillroll.llm.near_duplicates._spanning_forest", lambda distances, tile: []
    )
    with override_conf(spark, {MEMBERS_PER_BLOCK.key: "8"}):
        grouped_df = group_near_duplicates(make_documents_df(spark, texts), SIMILARITY)
    assert collect_ordered_by_id(
        grouped_df, "n_shingles", "component_id", "kept"
    ) == brute_force_groups(texts)


def test_shared_boilerplate_does_not_trigger_bulk_comparison(spark, monkeypatch):
    def fail_on_large_tile(distances, tile):
        if len(tile) > 8:
            raise ValueError(f"A tile of {len(tile)}")
        return [(0, member) for member in range(1, len(tile))]

    monkeypatch.setattr(
        "tillroll.llm.near_duplicates._across_groups", fail_on_large_tile
    )
    texts = [
        f"{generate_text('boilerplate', 150)} {generate_text(seed, 40)}"
        for seed in range(300)
    ]
    with override_conf(spark, {MEMBERS_PER_BLOCK.key: "8"}):
        grouped_df = group_near_duplicates(
            make_documents_df(spark, [*texts, replace_random_words(texts[7], 1, 2)]),
            SIMILARITY,
        )
    assert collect_ordered_by_id(grouped_df, "component_id") == [*range(300), 7]


def generate_templated_texts(count):
    """Generate texts with a Jaccard similarity of about 0.8, just below the near-duplicate threshold."""
    return [
        f"{generate_text('form', 150)} f{seed} {generate_text(seed, 19)}"
        for seed in range(count)
    ]


def test_skips_cross_block_comparison_for_templated_texts_below_threshold(
    spark, monkeypatch
):
    def fail_on_multiple_full_blocks(distances, tile):
        if (np.bincount(tile.field("block").to_numpy()) > 2).sum() > 1:
            raise ValueError("A tile of two full blocks")
        return []

    monkeypatch.setattr(
        "tillroll.llm.near_duplicates._across_groups", fail_on_multiple_full_blocks
    )
    with override_conf(spark, {MEMBERS_PER_BLOCK.key: "8"}):
        grouped_df = group_near_duplicates(
            make_documents_df(spark, generate_templated_texts(300)), SIMILARITY
        )
    assert collect_ordered_by_id(grouped_df, "component_id") == list(range(300))


@pytest.mark.parametrize("place", [0, 30, 60])
def test_second_pass_links_blank_template_to_all_templated_texts(
    spark, monkeypatch, place
):
    monkeypatch.setattr(
        "tillroll.llm.near_duplicates._spanning_forest", lambda distances, tile: []
    )
    texts = generate_templated_texts(60)
    texts.insert(place, f"{generate_text('form', 150)} blank{place}")
    with override_conf(spark, {MEMBERS_PER_BLOCK.key: "4"}):
        grouped_df = group_near_duplicates(make_documents_df(spark, texts), SIMILARITY)
    assert (
        collect_ordered_by_id(grouped_df, "component_id")
        == [group for _, group, _ in brute_force_groups(texts)]
        == [0] * 61
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    first, second, third = (generate_text(seed, 200) for seed in range(3))
    expected = [
        (5, first, "a"),
        (5, second, "a"),
        (None, third, "a"),
        (8, None, "a"),
        (9, None, "a"),
    ]
    duplicates = [
        expected[0],
        expected[2],
        expected[3],
        (None, first, "b"),
        (6, replace_random_words(first, 1, 1), "b"),
    ]
    assert_same_rows(
        drop_near_duplicates(
            create_small_df(spark, duplicates + expected, DOCUMENTS_SCHEMA)
        ).collect(),
        expected,
    )


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    hashes = np.random.default_rng(1).integers(0, 2**64, (2000, 60), np.uint64)
    left, right = (
        compute_signatures(RaggedArray(subset.ravel(), np.full(2000, 45)))
        for subset in (hashes[:, :45], hashes[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.65 * 0.25 / SIGNATURE_LENGTH


def test_early_termination_does_not_change_signature():
    hashes = np.random.default_rng(2).integers(0, 2**64, 700, np.uint64)
    singleton_signatures = compute_signatures(RaggedArray(hashes, np.ones(700, int)))
    assert (
        compute_signatures(RaggedArray(hashes, np.array([700])))[0]
        == singleton_signatures.min(axis=0)
    ).all()


def test_parity_filter_has_no_false_negatives_across_sketch_widths():
    texts = [
        replace_random_words(generate_text(1, length), length, 2)
        for length in range(115, 145)
    ]
    texts.sort(key=lambda text: len(shingles(text)))
    sketches = SIMILARITY.sketches([text.encode() for text in texts])
    lower_bounds = SIMILARITY.least_distances(
        sketches.field("size").to_numpy(), sketches.field("parity").to_pylist()
    )
    pairs = list(combinations(range(len(texts)), 2))
    similar_pairs = {
        (i, j)
        for i, j in pairs
        if SIMILARITY.links(texts[i].encode(), texts[j].encode())
    }
    assert (
        set()
        < similar_pairs
        <= {pair for pair in pairs if lower_bounds[pair] < np.inf}
        < set(pairs)
    )


def test_connected_components_merge_long_chains_and_stars_across_tasks(spark):
    edges = [(n, n + 1) for n in range(1500) if n != 700] + [
        (5000, 5001 + n) for n in range(500)
    ]
    random.Random(1).shuffle(edges)
    with override_conf(spark, {LINKS_PER_TASK.key: "300"}), interim_tables(
        spark
    ) as store:
        roots = dict(
            find_connected_components(
                create_small_df(spark, edges, "left long, right long"), store
            ).collect()
        )
    component_roots = [
        {roots[node] for node in nodes}
        for nodes in (range(701), range(701, 1501), range(5000, 5501))
    ]
    assert list(map(len, component_roots)) == [1, 1, 1]
    assert len(set.union(*component_roots)) == 3


def test_sample_matches_reference_sql(spark, sample_dir):
    expected_columns, expected_rows = run_sql(
        sample_dir, queries_sql.NEAR_DUPLICATE_GROUPS
    )
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df.collect(), expected_rows)
