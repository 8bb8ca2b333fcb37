import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reissue.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from reissue.llm.vocabulary import Vocabulary, get_tokenizer_path
from reissue.session import create_local_frame
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_json(get_tokenizer_path("byte_bpe_50k.json"))


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def get_contiguous_fills(placements):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_slot_plan_matches_reference_best_fit(lengths):
    placements = [
        (
            slots.first_sequence + sequence_index,
            slots.first_offset + slot_index * slots.length,
            slots.length,
        )
        for slots in plan_slots(Counter(lengths), 20)
        for sequence_index, slot_index in (
            divmod(rank, slots.per_sequence)
            for rank in range(slots.end_rank - slots.first_rank)
        )
    ]
    assert get_contiguous_fills(placements) == reference_best_fit(lengths, 20)


def test_slot_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_skewed_length_is_ranked_across_multiple_groups(spark):
    lengths = [7] * 300 + random.Random(0).choices(range(1, 33), k=200)
    pieces = create_local_frame(
        spark,
        ((length, "theirs", -1) for length in lengths),
        "length int, rank string, offset int",
    )
    packed = pack_pieces(pieces, 32, group_size=8)
    assert packed.columns == ["length", "rank", "sequence_id", "offset"]
    assert get_contiguous_fills(
        collect_sorted(packed, "sequence_id", "offset", "length")
    ) == reference_best_fit(lengths, 32)


def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    rng = random.Random(0)
    reference_tokenizer = Tokenizer.from_file(
        str(get_tokenizer_path("byte_bpe_50k.json"))
    )
    boundary_texts = [" a" * count for count in (62, 63, 64, 127, 128)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *boundary_texts,
                generate_text(rng, 3_000),
                *(generate_text(rng, size) for size in range(30)),
            ]
        )
    )
    texts[None] = "unnamed <|endoftext|>"
    pieces = tokenize_and_split(
        make_documents_df(spark, [*texts.items(), (3, texts[3])]),
        vocabulary,
        capacity=64,
    )

    pieces_by_doc = defaultdict(list)
    for sequence in assemble_sequences(pack_pieces(pieces, 64)).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 64
        for offset, length, doc_id, piece in sequence.pieces:
            pieces_by_doc[doc_id].append((piece, ids[offset : offset + length]))
    for doc_id, text in texts.items():
        ordered_pieces = [ids for _, ids in sorted(pieces_by_doc[doc_id])]
        expected = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
        assert sum(ordered_pieces, []) == expected * (2 if doc_id == 3 else 1)
        assert doc_id == 3 or (
            ordered_pieces[0] and all(len(ids) == 64 for ids in ordered_pieces[1:])
        )


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_and_split(make_documents_df(spark, []), vocabulary))
        ).collect()
        == []
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_local_frame(spark, [[None], [0], [5], [6]], "length int"), 5)
