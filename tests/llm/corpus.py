"""Small test corpora. All texts and both languages are synthetic."""

import re

from pyspark.sql import functions as F

from reissue.session import create_local_frame

SYLLABLES = {
    "north": ("sk", "ar", "ull", "tv", "ing", "ør", "ed", "st", "ja", "kk"),
    "south": ("la", "mi", "ño", "que", "ci", "ba", "zo", "ré", "pa", "gu"),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "no\N{NO-BREAK SPACE}break \x00 nul \x1c É 語 😀",
    "1234 5678 !?",
    "x" * 3_000,
)
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row text_hash found profile pieces piece start end length offset sequence_id item bucket block first count "
    "label draw score kept n_words failure_bits chunk shard repeats spans cut wanted stretches serial rank ids"
).split()


def words(rng, n_words, language="north"):
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng, n_words, language="north"):
    """Generate a single line of ``n_words`` random words, in twelve-word sentences."""
    tokens = words(rng, n_words, language)
    return " ".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def replace_random_words(rng, text, n_replacements):
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_replacements):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return split_words((text or "").encode().lower().decode())


def shingles(tokens, size):
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
    } - {()}


def brute_force_components(sets, threshold):
    """Label each set with the lowest index in its connected component, using all-pairs Jaccard similarity."""
    labels = list(range(len(sets)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            if (
                left
                and labels[i] != labels[j]
                and len(left & right) >= threshold * len(left | right)
            ):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def make_documents_df(spark, rows, schema="doc_id long, text string"):
    """Build a DataFrame from ``rows`` and add every column in ``COLLIDING_COLUMNS``."""
    return create_local_frame(spark, rows, schema).withColumns(
        {name: F.lit("theirs") for name in COLLIDING_COLUMNS}
    )
