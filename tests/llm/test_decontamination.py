"""Test spaced-seed overlap detection against a brute-force search of all alignments."""

from itertools import combinations
from random import Random

import pytest

from tests.frames import create_df, collect_sorted_rows
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from ullage.llm.decontamination import (
    SpacedSeedScheme,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)

pytestmark = pytest.mark.side_by_side

BENCHMARK_ITEMS = {
    item_id: generate_text(item_id, n_words)
    for item_id, n_words in enumerate([3, 7, 10, 12, 13, 40, 60])
}


def test_overlap_allows_two_substitutions_per_window_but_not_three(spark):
    words = [f"word{pos}" for pos in range(13)]
    edit_sets = [
        positions
        for count in (0, 1, 2, 3)
        for positions in combinations(range(13), count)
    ]
    texts = (
        " ".join("x" if i in edits else w for i, w in enumerate(words))
        for edits in edit_sets
    )
    overlaps_df = find_overlaps(
        create_documents_df(spark, enumerate(texts)),
        _create_items_df(spark, {1: " ".join(words)}),
    )
    assert collect_sorted_rows(overlaps_df, "doc_id") == [
        (n,) for n, edits in enumerate(edit_sets) if len(edits) < 3
    ]


def test_overlaps_match_brute_force(tight):
    rng, texts = Random(3), list(EDGE_CASE_TEXTS)
    for seed in range(100, 300):
        item_words = rng.choice(list(BENCHMARK_ITEMS.values())).split()
        passage = item_words[rng.choice([0, rng.randrange(len(item_words))]) :][
            : rng.randint(7, 30)
        ]
        passage = replace_random_words(
            " ".join(passage), seed, rng.randint(0, len(passage) // 4)
        )
        texts.append(
            f"{generate_text(seed, seed % 3 * 5)} {passage} {generate_text(seed + 200, seed % 5 * 5)}"
        )
    items = {**BENCHMARK_ITEMS, 7: None, 8: ""}
    overlaps_df = find_overlaps(
        create_documents_df(tight, enumerate(texts)), _create_items_df(tight, items)
    )
    expected = {
        (n, i)
        for n, text in enumerate(texts)
        for i in items
        if by_hand.has_ngram_overlap(text, items[i])
    }
    assert len(expected) > 30
    assert set(collect_sorted_rows(overlaps_df, "doc_id", "item_id")) == expected


def test_spans_use_code_point_offsets_and_rows_are_checked_independently(spark):
    prefix = f"😀 É {generate_text(50, 200_000)}: “"
    passage = BENCHMARK_ITEMS[5].upper().replace(" ", ",\n")
    contaminated_text = f"{prefix}{passage}”."
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (1, "clean"),
        (None, BENCHMARK_ITEMS[5]),
        (None, None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    benchmark_df = with_conflicting_columns(
        _create_items_df(spark, BENCHMARK_ITEMS).union(
            _create_items_df(spark, BENCHMARK_ITEMS)
        )
    )

    flagged_df = flag_contaminated(docs, benchmark_df)
    assert_columns_pass_through(flagged_df, ["overlaps"])
    span = (len(prefix), len(prefix) + len(passage), 5)
    assert collect_sorted_rows(
        flagged_df, "doc_id", "contaminated", "item_ids", "overlaps"
    ) == [
        (None, False, [], []),
        (None, True, [5], [(0, len(BENCHMARK_ITEMS[5]), 5)]),
        (1, False, [], []),
        *[(1, True, [5], [span])] * 2,
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
    ]
    assert drop_contaminated(docs, _create_items_df(spark, {})).count() == len(rows)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeedScheme(masks=("111111",))


def _create_items_df(spark, texts_by_id):
    return create_df(spark, "item_id bigint, text string", texts_by_id.items())
