"""Token ids of words from a ``tokenizers`` JSON file, looked up once per distinct word and process.

Both supported file kinds cut text before it merges: no token reaches over the white space in front of a word.
So a text's ids are those of its words in a row, and a process encodes each distinct word once. The merges run
through ``tiktoken`` with the file's own vocabulary as ranks; words outside plain Latin text, and those that may
hold a special token, go to the ``tokenizers`` library itself.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from cloudtrace.llm.batches import span_hashes

# Split patterns of the two file kinds, as the files state them.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
# Stands for the file's end-of-word mark; this byte is in no UTF-8 text.
WORD_END = b"\xff"
_PLAIN = re.compile("[\\t-\\r -~\u00a1-\u024f]*")
# Distinct words that a process remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Ids of single words, equal to those of ``Tokenizer.encode(word, add_special_tokens=False)``."""

    def __init__(self, content: str):
        spec = json.loads(content)
        self.library = Tokenizer.from_str(content)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        suffix = spec["model"]["end_of_word_suffix"] or ""
        alphabet, self.ranks = _byte_alphabet(), {}
        for token, number in spec["model"]["vocab"].items():
            if token not in self.special:
                ends = bool(suffix) and token.endswith(suffix)
                raw = bytes(alphabet[c] for c in (token[: -len(suffix)] if ends else token))
                self.ranks[raw + WORD_END * ends] = number
        self.longest = max(map(len, self.ranks))
        self.words_end = bool(suffix)
        self.pattern = regex.compile(WORD_PATTERN if suffix else BYTE_PATTERN)
        self.merges = tiktoken.Encoding("file", pat_str=BYTE_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        if not _PLAIN.fullmatch(text) or any(s in text for s in self.special):
            return self.library.encode(text, add_special_tokens=False).ids
        if not self.words_end:
            return self.merges.encode_ordinary(text)
        pieces = self.pattern.findall(unicodedata.normalize("NFC", text).lower())
        return [i for p in pieces for i in self.merge(p.encode() + WORD_END)]

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece of the split pattern."""
        number = self.ranks.get(piece)
        return [number] if number is not None else self.merges._encode_single_piece(piece)


@lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    return Encoder(content)


class TokenTable:
    """Ids of the byte spans of a text buffer, remembered by the span's hash."""

    def __init__(self, content: str):
        self.encoder = encoder(content)
        self._clear()

    def _clear(self) -> None:
        # Entry e has the ids flat[first[e]:first[e + 1]]; hashes are in order, each with its entry.
        self.hashes, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.first, self.flat = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _entries(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(self.hashes) > REMEMBERED_WORDS:
            self._clear()
        distinct, at, inverse = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, distinct[-1:] + np.uint64(1))[place] != distinct
        ids = [self.encoder.ids(data[a:b].tobytes().decode()) for a, b in zip(start[at[new]], end[at[new]])]
        entries = np.arange(len(ids), dtype=np.int32) + np.int32(len(self.first) - 1)
        self.hashes = np.insert(self.hashes, place[new], distinct[new])
        self.entry = np.insert(self.entry, place[new], entries)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(i) for i in ids], dtype=np.int64)])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(ids), np.uint32)])
        return self.entry[np.searchsorted(self.hashes, distinct)][inverse]

    def lengths(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Number of tokens of each span."""
        entries = self._entries(data, start, end)
        return np.diff(self.first)[entries]

    def ids(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each span, and the ids of all spans in a row."""
        entries = self._entries(data, start, end)
        lengths = np.diff(self.first)[entries]
        shift = self.first[entries] - (np.cumsum(lengths) - lengths)
        return lengths, self.flat[np.repeat(shift, lengths) + np.arange(lengths.sum())]


@lru_cache(maxsize=2)
def token_table(content: str) -> TokenTable:
    """The process's own table for a tokenizer file."""
    return TokenTable(content)
