"""Encode text with a byte-pair tokenizer, caching token ids per segment.

A *segment* is one or a few pre-tokens. Text is split before whitespace that follows non-whitespace,
around a single line feed, and between a letter and punctuation. Byte-level and word-level BPE
tokenizers never merge across these boundaries, so a text's ids are the concatenation of its
segments' ids. Most segments recur, and a cache lookup is an order of magnitude faster than encoding
them again.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Sequence
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from haulscope.llm.corpus import WHITESPACE

ID_BYTES = 4
# Together, these two limits cap each worker's segment cache at about 75 MB.
MAX_REMEMBERED = 500_000
MAX_CACHED_CHARS = 32

# Characters with the Unicode White_Space property, for use inside a regex character class.
UNICODE_WHITESPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())

_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+")
_PROBE_TEXT = f"Plain words, {_LETTERS}. It's 12,50 €  here...\n\n\tend2\nEnd%% "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The folder must be available on every executor.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as unsigned 32-bit little-endian integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder(dict):
    """A cache from segments to packed token ids that encodes a segment on a cache miss."""

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self._spelling = {
            ord(char): self._as_model_reads(char) for char in f" {_LETTERS}"
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + "".join(token.content for token in added_tokens)
        if self.encode([probe]) != [pack_ids(self._ids(probe))]:
            raise ValueError(f"{path} does not encode a text segment by segment")

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the packed token ids of each text, without adding special tokens."""
        utf8_texts = [text.encode() for text in texts]
        content = b"".join(utf8_texts)
        text_offsets = np.cumsum([0, *map(len, utf8_texts)])
        boundaries = _find_segment_boundaries(content, text_offsets)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
        segments = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        dict_array = segments.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(map(self.__getitem__, distinct), pa.large_binary()).take(
            dict_array.indices
        )
        ids_per_text = pa.LargeListArray.from_arrays(
            np.searchsorted(boundaries, text_offsets), ids
        )
        return pc.binary_join(
            ids_per_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def __missing__(self, segment: str) -> bytes:
        if _PLAIN_WORD_PATTERN.fullmatch(segment):
            ids = pack_ids(
                [token.id for token in self._merge(segment.translate(self._spelling))]
            )
        else:
            ids = pack_ids(self._ids(segment))
        if len(self) >= MAX_REMEMBERED:
            # Frequent segments tend to be cached early, so evict the newer half.
            for _ in range(MAX_REMEMBERED // 2):
                self.popitem()
        if len(segment) <= MAX_CACHED_CHARS:
            self[segment] = ids
        return ids

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _as_model_reads(self, char: str) -> str:
        """Normalize and pre-tokenize one character.

        A plain word is a single pre-token, so it can be preprocessed character by character.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(char) if normalizer else char
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized))


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return this worker process's encoder, whose segment cache is reused across tasks."""
    return Encoder(path)


def _find_segment_boundaries(content: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return segment boundary offsets in concatenated UTF-8 texts delimited by ``text_offsets``."""
    padded = b"   " + content + b" "

    def match_bytes(wanted: bytes) -> np.ndarray:
        return np.frombuffer(padded.translate(_build_byte_mask(wanted)), bool)

    def lag(mask: np.ndarray, offset: int) -> np.ndarray:
        return mask[3 - offset : len(mask) - offset]

    is_space = match_bytes(WHITESPACE.encode())
    is_letter = match_bytes(ascii_letters.encode())
    # Non-ASCII whitespace is two or three bytes long and starts with one of these lead bytes.
    after_unicode_space = lag(match_bytes(b"\xc2"), 2) | lag(
        match_bytes(b"\xe1\xe2\xe3"), 3
    )
    is_boundary = lag(is_space, 0) & ~lag(is_space, 1) & ~after_unicode_space
    is_boundary |= (
        np.roll(is_boundary, 1) & lag(match_bytes(b"\n"), 1) & lag(is_letter, 0)
    )
    is_boundary |= lag(is_letter, 1) & lag(match_bytes(b'!"#$%&()*,-./:;?'), 0)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@lru_cache
def _build_byte_mask(wanted: bytes) -> bytes:
    return bytes(code in wanted for code in range(256))
