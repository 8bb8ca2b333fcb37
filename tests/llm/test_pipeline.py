import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reissue.llm.plans import SCHEMAS
from reissue.llm.vocabulary import get_tokenizer_path
from reissue.session import create_local_frame
from tests.builders import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    generate_text,
    words,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on rows and labels and returns each stage's output."""
    monkeypatch.setattr(
        corpus_pipeline, "scratch_folder", lambda *_: str(tmp_path / "stages")
    )

    def run_pipeline(rows, labels):
        make_documents_df(spark, rows, SCHEMAS["documents"]).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        create_local_frame(spark, labels, SCHEMAS["labels"]).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        final_df = corpus_pipeline.run(spark, str(tmp_path))
        return [
            *(
                spark.read.parquet(f"{tmp_path}/stages/{name}")
                for name, _ in corpus_pipeline.STAGES[:-1]
            ),
            final_df,
        ]

    return run_pipeline


def test_each_stage_removes_only_targeted_content(run):
    rng = random.Random(0)
    clean_texts = {
        n: generate_text(rng, rng.randrange(120, 200), ("north", "south")[n % 2])
        for n in range(60)
    }
    clean_texts[60] = generate_text(rng, 5_000)
    # Synthetic low-quality documents.
    low_quality_texts = {
        n: "!! ".join(words(rng, 3) * 30).upper() for n in range(100, 120)
    }
    empty_texts = {200: None, 201: ""}
    duplicate_texts = {
        300: clean_texts[0],
        301: replace_random_words(rng, clean_texts[1], 1),
    }
    unique_prefix = generate_text(rng, 150)
    overlapping_texts = {
        400: f"{unique_prefix} {' '.join(clean_texts[2].split()[:70])}"
    }
    texts = (
        clean_texts
        | low_quality_texts
        | empty_texts
        | duplicate_texts
        | overlapping_texts
    )
    language_labels = {n: ("north", "south")[n % 2] for n in range(50)}
    rows = [
        (n, text, language_labels.get(n), None, len(text or ""))
        for n, text in texts.items()
    ]
    quality_labels = [
        *((n, 1, None) for n in (*range(40), 200, 201)),
        *((n, 0, None) for n in range(100, 115)),
    ]

    *stage_outputs, packed = run([*rows, rows[5]], quality_labels)
    expected_ids_by_stage = [
        sorted([5, *(texts.keys() - low_quality_texts)]),
        sorted([5, *clean_texts, *duplicate_texts, 400]),
        [*clean_texts, 400],
        [*clean_texts, 400],
    ]
    assert [
        [doc_id for (doc_id,) in collect_sorted(docs, "doc_id")]
        for docs in stage_outputs
    ] == expected_ids_by_stage
    assert all(docs.dtypes == stage_outputs[0].dtypes for docs in stage_outputs)
    expected_texts = clean_texts | {400: unique_prefix}
    expected_rows = [
        (n, text, len(text), "theirs") for n, text in expected_texts.items()
    ]
    assert (
        collect_sorted(stage_outputs[-1], "doc_id", "text", "n_chars", "row")
        == expected_rows
    )
    reference_tokenizer = Tokenizer.from_file(
        str(get_tokenizer_path("byte_bpe_50k.json"))
    )
    expected_token_counts = [
        (n, len(reference_tokenizer.encode(text)) + 1)
        for n, text in expected_texts.items()
    ]
    assert (
        collect_sorted(packed.groupBy("doc_id").sum("length")) == expected_token_counts
    )


def test_empty_input_produces_no_rows(run):
    assert all(stage.isEmpty() for stage in run([], []))
