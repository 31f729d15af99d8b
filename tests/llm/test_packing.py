"""Tests for variable-capacity best-fit packing and the document-to-sequence round trip."""

from __future__ import annotations

import base64
import random
from collections import defaultdict

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import create_df, generate_words
from tillhouse.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    compute_step_costs,
)
from tillhouse.llm.tokens import SPLIT_PATTERN, Tokenizer, read_tokenizer_file


@pytest.fixture(scope="module")
def encoding():
    lines = read_tokenizer_file(None, DEFAULT_TOKENIZER).splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_best_fit_picks_bin_with_least_remaining_capacity():
    assert pack_best_fit([3, 6, 7, 4], {10: 10}) == [(10, [2, 0]), (10, [1, 3])]


def test_bins_open_at_lowest_unit_cost_and_shrink_to_fit():
    costs = {4: 5, 10: 10, 20: 30}
    assert pack_best_fit([12, 9, 8, 8, 4], costs) == [
        (20, [0, 2]),
        (10, [1]),
        (10, [3]),
        (4, [4]),
    ]
    assert pack_best_fit([6, 6, 6], {6: 7, 10: 10}) == [(6, [0]), (6, [1]), (6, [2])]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 64)),
    st.dictionaries(st.integers(1, 63), st.integers(1, 99)),
)
def test_items_are_packed_once_in_cheapest_bin_that_fits_the_load(sizes, costs):
    costs[64] = 70
    bins = pack_best_fit(sizes, costs)
    assert sorted(index for _, contents in bins for index in contents) == list(
        range(len(sizes))
    )
    for capacity, contents in bins:
        load = sum(sizes[index] for index in contents)
        assert load <= capacity and costs[capacity] == min(
            cost for size, cost in costs.items() if size >= load
        )


def test_mixed_capacities_cost_less_than_max_capacity_with_little_padding():
    rng = random.Random(2)
    costs = compute_step_costs()
    sizes = [min(int(rng.lognormvariate(6, 1.2)) + 1, 8192) for _ in range(2048)]
    mixed = pack_best_fit(sizes, costs)
    uniform = pack_best_fit(sizes, {8192: costs[8192]})
    assert sum(costs[capacity] for capacity, _ in mixed) < costs[8192] * len(uniform)
    assert sum(sizes) > 0.99 * sum(capacity for capacity, _ in mixed)


def test_per_word_encoding_matches_full_text_encoding(encoding):
    rng = random.Random(4)
    tokenizer = Tokenizer(read_tokenizer_file(None, DEFAULT_TOKENIZER))
    parts = [
        " ",
        " ",
        "\n",
        "\t",
        " ",
        "\x1c",
        "it",
        "'s",
        "12",
        "é",
        "😀",
        ".",
        "<|endoftext|>",
    ]
    for text in ("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)):
        assert tokenizer.encode(text) == [
            *encoding.encode_ordinary(text),
            tokenizer.end_of_text,
        ]
    assert encoding.decode(tokenizer.encode("ab" * 70_000)[:-1]) == "ab" * 70_000


def test_documents_round_trip_through_packed_sequences(spark, encoding):
    rng = random.Random(6)
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(60))))
        for doc_id in range(90)
    ]
    rows += [
        rows[5],
        rows[5],
        (5, "same id"),
        (None, "no id"),
        (100, None),
        (101, "long " * 1000),
    ]
    documents = create_df(spark, rows)
    costs = compute_step_costs((16, 32, 64), overhead=4, attention_parity=256)
    placements = pack_documents(documents, costs, group_pieces=50)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(documents, placements).collect()
    }

    tokens = defaultdict(list)
    for row in placements.orderBy("token_start").collect():
        sequence = sequences[row.sequence_id].token_ids
        tokens[row.doc_id, row.text_hash, row.copy] += sequence[
            row.offset : row.offset + row.n_tokens
        ]
    restored = [
        (doc_id, encoding.decode(ids[:-1])) for (doc_id, _, _), ids in tokens.items()
    ]
    assert_same_rows(restored, [(doc_id, text or "") for doc_id, text in rows])
    assert all(len(row.token_ids) <= row.capacity for row in sequences.values())
    assert_same_rows(
        pack_documents(documents.coalesce(1), costs, group_pieces=50), placements
    )
