"""What all byte-level byte-pair encodings have in common."""

from __future__ import annotations

# How they cut text into words: contractions, letters, digits and other signs,
# each with the space before it, and runs of white space.
WORD_PATTERN = (
    r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def byte_level_merges(description: dict) -> list[tuple[str, str]]:
    """The merges of a parsed tokenizer description, by rank."""
    model, splitter = description["model"], description.get("pre_tokenizer") or {}
    if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or model["type"] != "BPE":
        raise ValueError("the tokenizer is not a byte-level byte-pair encoding without a prefix space")
    return [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
