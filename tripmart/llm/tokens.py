"""Token ids of a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken

# The vocabulary's split rule; possessive repeats only save time.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


# The vocabulary's one control token; its id follows the ranks.
_END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def encoder(ranks: str, control: bool = True) -> Callable[[str], bytes]:
    """Function from a text to its ids as little-endian unsigned 32-bit numbers.

    ``ranks`` is a file of token ranks.  A control token spelled out in a text
    becomes that token's id if ``control`` is set, and ordinary text otherwise.
    """
    with open(ranks, "rb") as lines:
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {_END_OF_TEXT: len(vocabulary)} if control else {}
    encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=vocabulary, special_tokens=special)

    def encode(text: str) -> bytes:
        # Few texts hold the token, and the others take the shorter way.
        ids = encoding.encode(text, allowed_special="all") if control and _END_OF_TEXT in text else encoding.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    return encode
