"""Token ids from public tokenizer files, for use inside Spark tasks.

A tokenizer travels to the tasks as the bytes of its file, so executors need no copy of the
file. Each Python worker builds the encoder once and keeps it.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from typing import NamedTuple

import numpy as np

# The split pattern that byte-level BPE files imply when they ask for the standard pre-tokenizer.
BYTE_LEVEL_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class TokenizerFile(NamedTuple):
    """A tokenizer's file: ``kind`` is its extension, ``digest`` names its exact version."""

    kind: str
    content: bytes
    digest: str


def read_tokenizer(path: str) -> TokenizerFile:
    """Read a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file on the driver."""
    kind = os.path.splitext(path)[1].lstrip(".")
    if kind not in ("json", "model"):
        raise ValueError(f"a tokenizer file ends in .json or .model, not {path!r}")
    with open(path, "rb") as file:
        content = file.read()
    return TokenizerFile(kind, content, hashlib.sha256(content).hexdigest())


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _as_tiktoken(spec: dict):
    """The same encoder in tiktoken, which is about four times as fast, or None.

    Only plain byte-level BPE files qualify: no normalizer, the standard split pattern, and
    merges numbered in the order in which they apply, so that ids can serve as merge ranks.
    """
    pre, model, added = spec.get("pre_tokenizer") or {}, spec["model"], spec.get("added_tokens", [])
    plain = (model["type"] == "BPE" and spec.get("normalizer") is None and pre.get("type") == "ByteLevel"
             and pre.get("use_regex", True) and not pre.get("add_prefix_space")
             and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix",
                                                "byte_fallback", "ignore_merges"))
             and not any(t.get(k) for t in added for k in ("lstrip", "rstrip", "single_word", "normalized")))
    if not plain:
        return None
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    ids = [model["vocab"]["".join(pair)] for pair in pairs]
    if ids != sorted(set(ids)):
        return None
    import tiktoken

    special, to_byte = {t["content"]: t["id"] for t in added}, _byte_of_char()
    ranks = {bytes(to_byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=4)
def encoder(tokenizer: TokenizerFile):
    """A function from a text to its token ids (uint32), without begin, end or padding tokens."""
    if tokenizer.kind == "model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
        return lambda text: np.asarray(pieces.encode(text), np.uint32)
    fast = _as_tiktoken(json.loads(tokenizer.content))
    if fast is not None:
        return lambda text: fast.encode_to_numpy(text, allowed_special="all").astype(np.uint32, copy=False)
    import tokenizers

    slow = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    slow.no_truncation()
    slow.no_padding()
    return lambda text: np.asarray(slow.encode(text, add_special_tokens=False).ids, np.uint32)
