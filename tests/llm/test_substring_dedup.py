import random
from fractions import Fraction

import pytest

from reissue.llm.paragraphs import tune_bands
from reissue.llm.substring_dedup import deduplicate_substrings, remove_duplicate_spans
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents_df,
    replace_random_words,
    lower_words,
    generate_text,
    shingles,
    split_words,
)


def reference_removed_indices(texts):
    """Return the indices of the words to remove from each text, computed by brute force."""
    removed_indices = [set() for _ in texts]
    first_doc_by_ngram = {}
    paragraphs = []
    for doc_id, text in enumerate(texts):
        words, start = lower_words(text), 0
        for i in range(len(words) - 49):
            if first_doc_by_ngram.setdefault(tuple(words[i : i + 50]), doc_id) < doc_id:
                removed_indices[doc_id].update(range(i, i + 50))
        for line_words in map(lower_words, (text or "").split("\n")):
            if len(line_words) >= 50:
                paragraphs.append(
                    (
                        doc_id,
                        range(start, start + len(line_words)),
                        shingles(line_words, 5),
                    )
                )
            start += len(line_words)
    labels = brute_force_components(
        [paragraph[2] for paragraph in paragraphs], Fraction(4, 5)
    )
    for (doc_id, word_indices, _), label in zip(paragraphs, labels, strict=True):
        if paragraphs[label][0] < doc_id:
            removed_indices[doc_id].update(word_indices)
    return removed_indices


def test_removed_spans_match_brute_force(spark):
    rng = random.Random(0)
    shared_passages = [generate_text(rng, size) for size in (49, 50, 51, 90, 150)]

    def generate_segment():
        passage = rng.choice(shared_passages)
        variants = [passage, passage.replace("a", "A"), passage.replace(". ", ".\n")]
        variants.append(replace_random_words(rng, passage, rng.randint(1, 4)))
        return rng.choice([*variants, generate_text(rng, 5), generate_text(rng, 70)])

    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 40_000)} {shared_passages[3]}",
        "again " * 200,
        "again " * 60,
    ]
    texts += [
        "".join(
            generate_segment() + rng.choice(" \n\n") for _ in range(rng.randint(1, 4))
        )
        for _ in range(120)
    ]
    rng.shuffle(texts)
    actual = (
        remove_duplicate_spans(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    for text, removed_indices, row in zip(
        texts, reference_removed_indices(texts), actual, strict=True
    ):
        assert [
            i for start, end in row.removed_spans for i in range(start, end)
        ] == sorted(removed_indices)
        assert (row.n_removed_words, row.spans) == (len(removed_indices), "theirs")
        assert split_words(row.text) == [
            word for i, word in enumerate(split_words(text)) if i not in removed_indices
        ]
        assert removed_indices or row.text == text


@pytest.mark.usefixtures("either_join")
def test_preserves_layout_and_drops_only_documents_emptied_by_deduplication(spark):
    rng = random.Random(1)
    passage, repeated_line, prefix, suffix = (
        generate_text(rng, size) for size in (60, 60, 30, 30)
    )
    unchanged_rows = [
        (1, f"First.\n{passage}"),
        (1, f"First.\n{passage}"),
        (2, f"{repeated_line}\n{repeated_line}"),
        (3, None),
        (4, ""),
    ]
    expected_text_by_row = {
        (5, f"Above.\n\n{passage}\nBelow.\n"): "Above.\n\nBelow.\n",
        (6, f"{prefix} {passage}\nNext"): f"{prefix}\nNext",
        (6, f"{passage} {suffix}"): suffix,
        (6, f"Nearly {passage}\nthe same"): "the same",
        (None, f" Unnamed\n{passage}\n"): " Unnamed",
    }
    result = deduplicate_substrings(
        make_documents_df(
            spark, [*unchanged_rows, *expected_text_by_row, (7, f"{passage}\n")]
        )
    )
    expected = [
        *unchanged_rows,
        *((doc_id, text) for (doc_id, _), text in expected_text_by_row.items()),
    ]
    assert collect_sorted(result) == collect_sorted(make_documents_df(spark, expected))


def test_first_document_keeps_all_occurrences_of_heavily_duplicated_passage(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 120).replace(". ", ".\n")
    texts = [
        f"{passage}\n{generate_text(rng, 20)}\n{passage}",
        *(f"{generate_text(rng, 20)}\n{passage}" for _ in range(200)),
    ]
    removed_counts = collect_sorted(
        remove_duplicate_spans(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "n_removed_words",
    )
    assert removed_counts == list(enumerate(map(len, reference_removed_indices(texts))))
    assert removed_counts[:2] == [(0, 0), (1, 120)]


def test_empty_input_produces_no_rows(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_tuned_bands_meet_recall_target_within_hash_budget(threshold):
    n_bands, n_rows = tune_bands(threshold)
    assert n_bands * n_rows <= 64 and (1 - threshold**n_rows) ** n_bands <= 0.001
