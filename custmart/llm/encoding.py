"""Exact token ids of whole texts, encoding each distinct piece of text once.

Byte-level and lower-case word tokenizers never merge across a space that
starts a word or a line's end, so a text is cut there and the pieces' ids, put
together, are the text's ids. Most pieces repeat, so a task encodes only those
it has not met lately, in batches.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable

import numpy as np
import tiktoken
from tokenizers import Encoding, Tokenizer

CACHED_CHARACTERS = 8_000_000
LONG_TEXT = 200_000
# How byte-level tokenizers split a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Of two white-space characters before a word, each is cut off rightly; longer runs and those at the end may be one token.
_LONG_GAP = re.compile(r"\s\s(?:\s|\Z)")
_AFTER_TEXT = re.compile(r"(?<=\S)(?= )")


def pieces(text: str, special: Iterable[str] = ()) -> list[str]:
    """Cut a text before spaces and around line ends where no token can span the cut."""
    if "\0" in text or _LONG_GAP.search(text) or any(s in text for s in special):
        return _AFTER_TEXT.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class PieceEncoder:
    """Looks up ``value`` of each piece's encoding; ``definition`` is a tokenizer's JSON text."""

    def __init__(self, definition: str, value: Callable[[Encoding], object]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.value = value
        self.known: dict[str, object] = {}
        self.characters = 0

    def __call__(self, texts: list[str]) -> list[list[object]]:
        """The values of each text's pieces, in order."""
        if self.characters > CACHED_CHARACTERS:
            self.known.clear()
            self.characters = 0
        cut = [pieces(t, self.special) for t in texts]
        new = list(set().union(*cut) - self.known.keys())
        self.characters += sum(map(len, new))
        self.known.update(zip(new, map(self.value, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        get = self.known.__getitem__
        return [list(map(get, p)) for p in cut]


def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a JSON text, in a faster library.

    The vocabulary's ids are its merge order, which is all that the faster
    encoder needs; it gives the same ids.
    """
    spec = json.loads(definition)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Byte-level vocabularies write each byte as a printable character: itself, or one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {bytes(map(byte_of.__getitem__, token)): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def parts(text: str) -> list[str]:
    """A long text in parts of about ``LONG_TEXT`` characters, cut before spaces that start a word."""
    cuts, at = [0], 0
    while at + LONG_TEXT < len(text) and (gap := _AFTER_TEXT.search(text, at + LONG_TEXT)):
        cuts.append(at := gap.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def byte_level_encoder(definition: str, special: bool = True) -> Callable[[str], np.ndarray]:
    """Ids of whole texts under a byte-level BPE tokenizer's JSON text. Long texts are encoded in parts.

    Special tokens' strings inside texts become those tokens, or are ordinary text if not ``special``.
    """
    encoding = byte_level_encoding(definition)
    rules = {"allowed_special": "all"} if special else {"allowed_special": set(), "disallowed_special": ()}

    def encode(text: str) -> np.ndarray:
        if len(text) <= LONG_TEXT:
            return encoding.encode_to_numpy(text, **rules)
        return np.concatenate([encoding.encode_to_numpy(part, **rules) for part in parts(text)])

    return encode
