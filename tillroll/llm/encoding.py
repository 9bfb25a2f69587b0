"""Encode texts to token ids with a tokenizer file, one white-space chunk at a time.

Encoding a text through the tokenizers library costs about a microsecond a character, mostly
spent on words met before.  For a tokenizer whose tokens never cross white space, the ids of a
text are the ids of its white-space chunks put together, so each worker encodes a chunk once and
looks it up afterwards.  A tokenizer of another kind is found out by a probe and encodes whole texts.
Where many texts are at hand, `encode_texts` looks all their chunks up at once, in Arrow.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.workers import kept

#: Chunks kept by a worker; the table is emptied when full, so memory stays bounded.
MOST_CHUNKS = 500_000

_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:|#$%&*)]*)")
#: str.split() parts texts here, which tokenizers do not count as white space.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"
#: _PLAIN and _NOT_SPACE as Arrow reads them.
_PLAIN_PARTS, _ODD_SPACE = r"^(?P<word>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,!?;:|#$%&*)]*)$", "[\x1c-\x1f]"
_PROBES = ("Über", "CAFÉ,", "word.", "naïve!!", "to***", "straße", "is)")


def byte_characters() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies, as a table for str.translate."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class KnownIds:
    """Token ids of many strings, each encoded once by `encode` and then looked up."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self.encode = encode
        self.strings, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def of(self, strings: pa.Array) -> pa.Array:
        if len(self.strings) > MOST_CHUNKS:
            self.strings, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())
        place = pc.fill_null(pc.index_in(strings, value_set=self.strings), -1).to_numpy().copy()
        if len(gaps := np.flatnonzero(place < 0)):
            new = strings.take(pa.array(gaps)).dictionary_encode()
            place[gaps] = new.indices.to_numpy() + len(self.strings)
            self.ids = pa.concat_arrays([self.ids, self.encode(new.dictionary)])
            self.strings = pa.concat_arrays([self.strings, new.dictionary])
        return self.ids.take(pa.array(place))


class TextEncoder:
    """`encode(text)` gives the token ids of a text as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.bytes = byte_characters()
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.many_chunks, self.many_pieces = KnownIds(self._new_chunks), KnownIds(self._new_pieces)
        self.by_chunk = self._whole("Two words\nmore") == b"".join(map(self._whole, ("Two", "words", "more")))
        self.by_piece = self.by_chunk and all(self._from_pieces(x) == self._whole(x) for x in _PROBES)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_chunk or any(mark in text for mark in _NOT_SPACE):
            return self._whole(text)
        words, known = text.split(), self.chunks
        found = list(map(known.get, words))
        if None in found:
            if len(known) > MOST_CHUNKS:
                known.clear()
            for k, ids in enumerate(found):
                if ids is None:
                    word = words[k]
                    found[k] = ids = known.get(word) or self._chunk(word)
                    if len(word) < 40:
                        known[word] = ids
        return b"".join(found)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """What `encode` gives for each text, as binary values."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if not self.by_chunk:
            return pa.array(map(self.encode, texts.to_pylist()), pa.binary())
        odd = pc.match_substring_regex(texts, _ODD_SPACE)
        chunks = pc.utf8_split_whitespace(pc.if_else(odd, "", texts))
        ids = self.many_chunks.of(chunks.flatten())
        # The ids of a text's chunks lie side by side, so its own begin where those of its first chunk do.
        ends = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:][chunks.offsets.to_numpy() - chunks.offsets[0].as_py()]
        found = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), ids.buffers()[2]])
        if not pc.any(odd).as_py():
            return found
        return pc.replace_with_mask(found, odd, pa.array(map(self._whole, texts.filter(odd).to_pylist()), pa.binary()))

    def _new_chunks(self, chunks: pa.Array) -> pa.Array:
        parts = pc.extract_regex(chunks, _PLAIN_PARTS)
        whole = parts.is_null() if self.by_piece else pa.array(np.ones(len(chunks), bool))
        word, marks = (pc.fill_null(pc.struct_field(parts, k), "") for k in (0, 1))
        ids = pc.binary_join_element_wise(*map(self.many_pieces.of, (pc.utf8_lower(word), marks)), b"")
        return pc.replace_with_mask(ids, whole, pa.array(map(self._whole, chunks.filter(whole).to_pylist()), pa.binary()))

    def _new_pieces(self, pieces: pa.Array) -> pa.Array:
        ids, ends, tokenize = array("I"), [0], self.model.tokenize
        for piece in pieces.to_pylist():
            ids.extend([t.id for t in tokenize(self._coded(piece))] if piece else [])
            ends.append(4 * len(ids))
        return pa.Array.from_buffers(pa.binary(), len(pieces), [None, pa.py_buffer(array("i", ends)), pa.py_buffer(ids)])

    def _chunk(self, chunk: str) -> bytes:
        return (self.by_piece and self._from_pieces(chunk)) or self._whole(chunk)

    def _from_pieces(self, chunk: str) -> bytes | None:
        """Ids of Latin letters with marks behind them, straight from the merge table; None for other chunks."""
        if not (m := _PLAIN.fullmatch(chunk)):
            return None
        word, marks = m.groups()
        return self._piece(word.lower()) + (self._piece(marks) if marks else b"")

    def _piece(self, piece: str) -> bytes:
        if (ids := self.pieces.get(piece)) is None:
            if len(self.pieces) > MOST_CHUNKS:
                self.pieces.clear()
            ids = b"".join(map(int.to_bytes, [t.id for t in self.model.tokenize(self._coded(piece))], repeat(4), repeat("little")))
            self.pieces[piece] = ids
        return ids

    def _coded(self, piece: str) -> str:
        return piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.bytes)

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join(map(int.to_bytes, ids, repeat(4), repeat("little")))


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return kept(("encoder", path), lambda: TextEncoder(path))
