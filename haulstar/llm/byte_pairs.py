"""Token ids of whole texts for a byte-level BPE tokenizer file.

Where ids follow the order of merges, the file is a ranking of byte strings, which tiktoken applies several times
faster than the file's own library and with the same ids. A very long stretch without a break, on which tiktoken
takes quadratic time, goes to the file's own library.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np

# How such files split texts before they apply merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = 2000


def byte_of_symbol() -> dict[str, int]:
    """The files write printable Latin-1 bytes as themselves and the others, in order, as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class TextEncoder:
    """Encodes whole texts, special strings in them as the file's library does by default, without special tokens added."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        file = json.loads(tokenizer_json)
        vocabulary, added = file["model"]["vocab"], {t["content"]: t["id"] for t in file["added_tokens"]}
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in file["model"]["merges"]]
        plain = file["pre_tokenizer"] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        if not plain or file["normalizer"] or merged != sorted(merged):
            raise ValueError("not a byte-level BPE file whose ids follow its merges")
        symbol = byte_of_symbol()
        ranks = {bytes(symbol[c] for c in token): number for token, number in vocabulary.items() if token not in added}
        self.fast = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def __call__(self, text: str) -> np.ndarray:
        if len(text) > LONG and (" " * LONG in text or max(map(len, text.split(" "))) > LONG):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all")


@cache
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per worker and file, kept from task to task."""
    return TextEncoder(tokenizer_json)
