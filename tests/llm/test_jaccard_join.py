"""Test the Jaccard join against an all-pairs comparison, and its signatures' recall guarantee."""

from random import Random

import numpy as np
import pytest

from tests.frames import create_df, collect_sorted_rows
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.watching import results_of
from ullage.llm import tiles
from ullage.llm.components import connected_components
from ullage.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    similar_pairs,
)
from ullage.llm.partenum import PartEnum
from ullage.llm.texts import Ragged, lengths_to_bounds, mix64
from ullage.sources.workspace import scratch


def _generate_corpus() -> dict[int, str | None]:
    rng = Random(1)
    distinct_words = [f"w{i}" for i in range(104)]
    variants = [generate_text(1, 150)]
    for seed in range(250):
        variants.append(
            replace_random_words(rng.choice(variants), seed, rng.randint(1, 5))
        )
    long_text = generate_text(2, 30_000)
    boilerplate = generate_text(3, 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *variants,
        *[variants[7].upper().replace(" ", " \n")] * 200,
        *(
            f"{boilerplate} {generate_text(100 + n_words, n_words)}"
            for n_words in range(1, 40)
        ),
        # Nested sets of 100, 80, 64 and 51 shingles: two pairs at exactly 0.8 and one just below.
        *(" ".join(distinct_words[:n_words]) for n_words in (104, 84, 68, 55)),
        *(
            long_text,
            replace_random_words(long_text, 1, 300),
            f"{long_text[: len(long_text) * 3 // 4]} {generate_text(4, 7000)}",
        ),
    ]
    return dict(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))


CORPUS = _generate_corpus()
SHINGLE_SETS = {
    doc_id: frozenset(map(hash, by_hand.shingles(text)))
    for doc_id, text in CORPUS.items()
}


@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(50, 4, 2, 1), PartEnum(95, 1, 0, 2)]
)
def test_sets_at_threshold_share_a_signature_after_pruning(scheme):
    rng = np.random.default_rng(0)
    for n_shared in [*range(1, 120), 1000, 5000]:
        n_unshared = n_shared * 100 // scheme.percent - n_shared
        elements = mix64(rng.integers(2**62, size=n_shared + n_unshared))
        n_left_only = rng.choice([0, n_unshared // 2, rng.integers(n_unshared + 1)])
        sizes = np.array([n_shared + n_left_only, n_shared + n_unshared - n_left_only])
        sets = Ragged(
            np.concatenate([elements[: sizes[0]], elements[n_left_only:]]),
            lengths_to_bounds(sizes),
        )
        signatures, set_ids = scheme.sign(sets)
        # Worst-case ordering: every signature is treated as shared, and those in both sets rank last.
        in_both = np.isin(
            signatures,
            np.intersect1d(signatures[set_ids == 0], signatures[set_ids == 1]),
        )
        rank = (in_both.astype(np.int64) << 62) + (signatures >> 8).view(np.int64)
        selected, _ = scheme.needed(
            set_ids, sizes[set_ids], signatures.astype(np.int32), rank
        )
        assert set(signatures[selected][set_ids[selected] == 0]) & set(
            signatures[selected][set_ids[selected] == 1]
        )


@pytest.mark.side_by_side
def test_groups_match_brute_force_with_duplicate_ids_null_ids_and_extra_columns(tight):
    duplicate_id = next(
        doc_id for doc_id, text in CORPUS.items() if text == "two  words"
    )
    short_text = generate_text(5, 30)
    long_text = generate_text(6, 70)
    linked_rows = [
        (5, short_text),
        (5, long_text),
        (6, f"{short_text} more"),
        (4, f"{long_text} more"),
    ]
    rows = [
        *CORPUS.items(),
        (duplicate_id, CORPUS[duplicate_id]),
        (None, short_text),
        *linked_rows,
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(tight, rows))
    )

    roots = by_hand.find_connected_components(
        SHINGLE_SETS, by_hand.find_similar_pairs(SHINGLE_SETS)
    ) | {None: None, 4: 4, 5: 4, 6: 4}
    expected = [
        (doc_id, len(by_hand.shingles(text)), roots[doc_id]) for doc_id, text in rows
    ]
    assert sorted(collect_sorted_rows(groups_df), key=str) == sorted(expected, key=str)


@pytest.mark.side_by_side
def test_similar_pairs_match_brute_force_over_distinct_shingle_sets(spark):
    pairs_df, membership_df = similar_pairs(
        create_documents_df(spark, CORPUS.items()), PartEnum(percent=70)
    )
    representative_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(SHINGLE_SETS.items(), reverse=True)
        if shingles
    }
    assert dict(collect_sorted_rows(membership_df, "doc_id", "representative_id")) == {
        doc_id: representative_ids.get(shingles, doc_id)
        for doc_id, shingles in SHINGLE_SETS.items()
    }
    expected_pairs = sorted(
        by_hand.find_similar_pairs(
            {doc_id: shingles for shingles, doc_id in representative_ids.items()}, 70
        )
    )
    assert collect_sorted_rows(pairs_df) == [
        (
            a,
            b,
            len(SHINGLE_SETS[a] & SHINGLE_SETS[b])
            / len(SHINGLE_SETS[a] | SHINGLE_SETS[b]),
        )
        for a, b in expected_pairs
    ]


def test_large_cluster_of_near_duplicates_and_near_misses_skips_tile_comparisons(spark):
    template = generate_text(1, 200)
    near_duplicates = [
        (seed, replace_random_words(template, seed, 2)) for seed in range(1, 1500)
    ]
    near_misses = [
        (seed, replace_random_words(template, seed, 6)) for seed in range(2000, 3000)
    ]
    template_shingles = by_hand.shingles(template)
    near_misses = [
        (seed, text)
        for seed, text in near_misses
        if len(by_hand.shingles(text) - template_shingles) > 25
    ]
    with results_of(
        tiles, "open_tile_pairs", lambda pairs_df, *_: pairs_df.count()
    ) as pair_counts:
        deduped_df = drop_near_duplicates(
            create_documents_df(spark, [(0, template), *near_duplicates, *near_misses])
        )
    assert (collect_sorted_rows(deduped_df, "doc_id", "text"), pair_counts) == (
        [(0, template), *near_misses],
        [0],
    )


@pytest.mark.side_by_side
def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain = Random(2).sample(range(1000), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2500)),
        (7000, 7000),
    ]
    edges_df = create_df(spark, "a bigint, b bigint", edges).repartition(8)
    with scratch(spark, "test") as workspace:
        actual = dict(
            collect_sorted_rows(
                connected_components(edges_df, workspace, edges_per_task=10)
            )
        )
    roots = by_hand.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in roots.items() if node != root}
