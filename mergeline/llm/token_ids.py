"""Token ids of texts as packed bytes, from a tokenizer's JSON description."""

from __future__ import annotations

import functools
import json

import numpy as np
import tiktoken

from mergeline.llm.byte_level import WORD_PATTERN, byte_level_merges, byte_symbols

#: Ids travel as little-endian unsigned 32-bit numbers.
ID_TYPE = np.dtype("<u4")


class IdEncoder:
    """Encodes texts as the ``tokenizers`` library does.

    The merges run in ``tiktoken``, which takes a fraction of the time; its ranks are
    then translated into the description's ids. Nothing of a text is remembered, so a
    worker's memory does not grow with the texts it has seen.
    """

    def __init__(self, description: str):
        parsed = json.loads(description)
        merges = byte_level_merges(parsed)
        byte_of = {symbol: b for b, symbol in enumerate(byte_symbols())}
        tokens = [*byte_of, *dict.fromkeys(left + right for left, right in merges)]
        ranks = {bytes(byte_of[c] for c in token): rank for rank, token in enumerate(tokens)}
        self.merger = tiktoken.Encoding("merges", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.id_of_rank = [parsed["model"]["vocab"][token] for token in tokens]
        self.added = {t["content"]: np.array([t["id"]], ID_TYPE).tobytes() for t in parsed["added_tokens"]}

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, without added begin or end tokens. The string of an
        added token is that token."""
        for token, its_id in self.added.items():
            if token in text:
                return its_id.join(map(self.encode, text.split(token)))
        ids = map(self.id_of_rank.__getitem__, self.merger.encode_ordinary(text))
        return np.fromiter(ids, ID_TYPE).tobytes()


@functools.lru_cache(maxsize=1)
def id_encoder(description: str) -> IdEncoder:
    """One encoder for all tasks of a worker process."""
    return IdEncoder(description)


def closing_ids(description: str) -> np.ndarray:
    """For every id, whether a sentence or line may end after that token."""
    vocabulary = json.loads(description)["model"]["vocab"]
    closes = np.zeros(max(vocabulary.values()) + 2, bool)
    # U+010A stands for the line feed in byte-level vocabularies.
    for token, number in vocabulary.items():
        closes[number] = token[-1:] in {".", "!", "?", "Ċ"}
    return closes
