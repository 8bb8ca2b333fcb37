"""Load byte-level BPE vocabularies from tiktoken or Hugging Face ``tokenizers`` files."""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary, loaded on the driver and serialised with tasks so executors don't need the file.

    ``spellings`` holds each token's bytes by id. ``pair_ranks`` maps id pairs to merge ranks (lowest merges first),
    and ``merged`` holds the resulting id by rank. Pre-tokens in ``whole`` map directly to one token without merging.
    The strings in ``special`` are split out as their own pre-tokens wherever they occur.
    """

    spellings: list[bytes]
    pair_ranks: dict[tuple[int, int], int]
    merged: list[int]
    whole: dict[bytes, int]
    special: tuple[bytes, ...] = ()

    @classmethod
    def from_ranks(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file, in which two tokens can merge if their concatenation is also a token."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        token_ids = {
            base64.b64decode(encoded_token): int(rank) for encoded_token, rank in lines
        }
        pair_ranks = {
            (token_ids[token[:split]], token_ids[token[split:]]): rank
            for token, rank in token_ids.items()
            for split in range(1, len(token))
            if token[:split] in token_ids and token[split:] in token_ids
        }
        tokens = _order_tokens_by_id(token_ids)
        return cls(tokens, pair_ranks, list(range(len(tokens))), whole=token_ids)

    @classmethod
    def from_json(cls, path: str | Path) -> Vocabulary:
        """Load a byte-level BPE ``tokenizers`` file. As in that library, added tokens match anywhere in the text."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_ids = model["vocab"]
        byte_decoder = _unicode_to_byte_map()
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        return cls(
            spellings=_order_tokens_by_id(
                {
                    token.translate(byte_decoder).encode("latin-1"): token_ids[token]
                    for token in token_ids
                }
                | added_tokens
            ),
            pair_ranks={
                (token_ids[left], token_ids[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            merged=[token_ids[left + right] for left, right in merges],
            whole=added_tokens,
            special=tuple(added_tokens),
        )


def _order_tokens_by_id(token_ids: dict[bytes, int]) -> list[bytes]:
    tokens_by_id = {token_id: token for token, token_id in token_ids.items()}
    return [
        tokens_by_id.get(token_id, b"") for token_id in range(max(tokens_by_id) + 1)
    ]


def _unicode_to_byte_map() -> dict[int, int]:
    """Map code points from U+0100 up to the space and non-printable bytes they represent in JSON vocabularies."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, start=0x100))
