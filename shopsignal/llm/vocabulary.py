"""Helpers for tokenizer files in the JSON format of the tokenizers library."""

import os
from pathlib import Path

from tokenizers import Tokenizer

# The regex that the library's byte-level pre-tokenizer uses to split text.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from a JSON string, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def parse_merge_pairs(model: dict) -> list[list[str]]:
    """Return the model's merges as token pairs, highest priority first."""
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def _byte_alphabet() -> dict[int, int]:
    """Map placeholder code points to the bytes they represent.

    Byte-level vocabularies store printable bytes as themselves and all others as characters starting at U+0100.
    """
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, start=0x100))


_BYTE_ALPHABET = _byte_alphabet()


def byte_tokens() -> list[str]:
    """Return the token for each of the 256 byte values."""
    byte_to_code_point = {
        byte: code_point for code_point, byte in _BYTE_ALPHABET.items()
    }
    return [chr(byte_to_code_point.get(byte, byte)) for byte in range(256)]


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_BYTE_ALPHABET).encode("latin-1")
