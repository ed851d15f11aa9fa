"""Exact tokenizer output for whole texts at the price of their distinct words.

The tokenizers in use never merge across the border between a visible character
and the white space after it, nor between an ASCII letter and the punctuation
after it, so a text's tokens are those of its pieces cut there. Each distinct
piece is encoded once per Python worker and its tokens are reused.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from devpulse.llm.text_arrays import WHITE, string_pieces, text_bytes

#: Distinct pieces that a worker remembers; beyond that it starts afresh.
REMEMBERED = 1_000_000
#: New pieces that are encoded in one call.
AT_ONCE = 2000
PUNCTUATION = ".,;:!?"

#: Lead bytes of characters that may be white space outside ASCII.
_MAYBE_WHITE_2 = np.isin(np.arange(256), [0xC2])
_MAYBE_WHITE_3 = np.isin(np.arange(256), [0xE1, 0xE2, 0xE3])


_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


def piece_starts(raw: np.ndarray, offsets: np.ndarray, punctuation: np.ndarray) -> np.ndarray:
    """Positions at which pieces begin: text starts, white space after a visible character, punctuation after a letter."""
    white = WHITE[raw]
    cut = white.copy()
    cut[1:] &= ~white[:-1]
    cut[2:] &= ~((raw[1:-1] >= 128) & _MAYBE_WHITE_2[raw[:-2]])
    cut[3:] &= ~((raw[2:-1] >= 128) & _MAYBE_WHITE_3[raw[:-3]])
    cut[1:] |= punctuation[raw[1:]] & _LETTER[raw[:-1]]
    cut[offsets[:-1][offsets[:-1] < len(raw)]] = True
    return np.flatnonzero(cut)


class PieceTokenizer:
    """A tokenizer definition (the JSON text of a ``tokenizers`` file) applied to columns of texts."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
        added = json.loads(definition)["added_tokens"]
        self.separator, self.separator_id = next(((t["content"], t["id"]) for t in added if t["special"]), ("", -1))
        special = "".join(t["content"] for t in added)
        if any(c.isspace() for c in special):
            raise ValueError("an added token with white space can span pieces")
        self.punctuation = np.zeros(256, bool)
        self.punctuation[[ord(c) for c in PUNCTUATION if c not in special]] = True
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}

    def _learn(self, pieces: list[bytes]) -> None:
        """Encodes new pieces, many in one call: a special token between them keeps them apart."""
        separator = self.separator.encode()
        alone = [p for p in pieces if not separator or separator in p]
        for piece, found in zip(alone, self.tokenizer.encode_batch_fast([p.decode() for p in alone], add_special_tokens=False), strict=True):
            self.known[piece] = np.array(found.ids, np.uint32).tobytes()
        rest = [p for p in pieces if p not in self.known] if alone else pieces
        for k in range(0, len(rest), AT_ONCE):
            group = rest[k:k + AT_ONCE]
            ids = np.array(self.tokenizer.encode_batch_fast([separator.join(group).decode()], add_special_tokens=False)[0].ids, np.uint32)
            borders = np.flatnonzero(ids == self.separator_id) * 4
            flat = ids.tobytes()
            for piece, a, b in zip(group, [0, *(borders + 4).tolist()], [*borders.tolist(), len(flat)], strict=True):
                self.known[piece] = flat[a:b]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and the offset at which each text's begin (one more at the end)."""
        raw, offsets = text_bytes(texts)
        starts = piece_starts(raw, offsets, self.punctuation)
        coded = string_pieces(raw, np.diff(np.append(starts, len(raw)))).dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn([p for p in pieces if p not in self.known])
        tokens = [self.known[p] for p in pieces]
        lengths = np.array([len(t) for t in tokens], np.int64) // 4
        flat = np.frombuffer(b"".join(tokens), np.uint32)
        codes = coded.indices.to_numpy(zero_copy_only=False)
        size, begin = lengths[codes], (np.cumsum(lengths) - lengths)[codes]
        ends = np.cumsum(size)
        ids = flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - size), size)]
        return ids, np.append(0, ends)[np.searchsorted(starts, offsets)]


_loaded: dict[str, PieceTokenizer] = {}


def piece_tokenizer(definition: str) -> PieceTokenizer:
    """The worker's tokenizer for this definition, with what it remembers."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = PieceTokenizer(definition)
    return _loaded[key]
