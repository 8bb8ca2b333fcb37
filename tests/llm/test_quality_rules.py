import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reissue.llm import quality_rules as rules
from reissue.llm.measurements import measure_texts
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)


def measured_plainly(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    characters = "".join(words)
    return {
        "n_words": len(words),
        "word_chars": len(characters),
        "n_symbols": sum(character in "#*$%&|<>" for character in characters),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for n in range(3)
            }
        ),
        "n_distinct_words": len(set(words)),
        "n_lines": len(lines),
        "n_ended_lines": sum(split_words(line)[-1][-1] in ".!?\"'" for line in lines),
        "n_letters": sum(
            character.isalpha() or not character.isascii() for character in characters
        ),
        "n_capitals": sum("A" <= character <= "Z" for character in characters),
        "n_digits": sum("0" <= character <= "9" for character in characters),
        "n_exclamations": characters.count("!"),
    }


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS)
        | st.text("aaB  \n\n\r\x0b#!7é\xa0[", max_size=60),
        min_size=1,
        max_size=5,
    )
)
def test_measurements_match_reference_implementation(texts):
    assert pa.table(measure_texts(pa.array(texts, pa.string()))).to_pylist() == list(
        map(measured_plainly, texts)
    )


@pytest.fixture(scope="module")
def ledger(spark):
    rng = random.Random(0)
    repeated_passage = generate_text(rng, 25)
    texts = {
        1: generate_text(rng, 50),
        2: generate_text(rng, 49),
        3: f"{repeated_passage} {generate_text(rng, 50)} {repeated_passage}",
        4: f"{repeated_passage} {generate_text(rng, 49)} {repeated_passage}",
        5: generate_text(rng, 60).upper(),
        6: generate_text(rng, 60).upper().replace(" ", "# "),
        7: "Menu.\nMenu.\n" + generate_text(rng, 60),
        8: generate_text(rng, 100_001),
        9: None,
        None: "",
    }
    return rules.build_ledger(
        make_documents_df(spark, [*texts.items(), (2, texts[2])])
    ).cache()


def test_values_exactly_at_threshold_pass(ledger):
    assert collect_sorted(
        rules.apply_policy(ledger), "doc_id", "kept", "failed_rules"
    ) == [
        (None, False, ["too_short"]),
        (1, True, []),
        (2, False, ["too_short"]),
        (2, False, ["too_short"]),
        (3, True, []),
        (4, False, ["repetitive"]),
        (5, False, ["shouting"]),
        (6, False, ["symbols", "shouting"]),
        (7, True, []),
        (8, True, []),
        (9, False, ["too_short"]),
    ]


def test_ablation_counts_removals_unique_to_each_rule(ledger):
    assert collect_sorted(rules.ablate(ledger)) == [
        ("repetitive", 1, 1, 99, [], []),
        ("shouting", 2, 1, 60, [], ["symbols"]),
        ("symbols", 1, 0, 0, ["shouting"], ["shouting"]),
        ("too_short", 4, 4, 98, [], []),
    ]


def test_compares_policies_on_ledger_read_from_parquet(spark, ledger, tmp_path):
    ledger.write.parquet(str(tmp_path / "ledger"))
    comparison = rules.compare_policies(
        spark.read.parquet(str(tmp_path / "ledger")),
        rules.STANDARD_POLICY,
        rules.STRICT_POLICY,
    )
    assert collect_sorted(comparison.drop("n_words")) == [
        (False, False, 7),
        (True, False, 2),
        (True, True, 2),
    ]


def test_empty_input_produces_empty_ledger(spark):
    empty_ledger = rules.build_ledger(make_documents_df(spark, []))
    assert (
        rules.apply_policy(empty_ledger).collect()
        == rules.ablate(empty_ledger).collect()
        == []
    )


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit"):
        rules.build_ledger(
            make_documents_df(spark, []),
            [*rules.RULES, rules.Rule(0, "digits", "n_digits > 0")],
        )
