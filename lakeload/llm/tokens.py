"""Token ids of whole texts, from tokenizer files of the ``tokenizers`` library.

Natural text repeats its words, so each worker encodes a word once and keeps its ids. Texts are cut at
single spaces that come before a visible character: there, byte-level and word tokenizers begin a
new piece whatever stands before, so the ids of the parts, joined, are those of the whole text. Arrow cuts the
texts and finds their different parts; only these reach Python.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Characters of cached parts in a worker; the cache starts anew beyond them. They take about 20 bytes each.
CACHED = 6_000_000
# Bytes of text to encode at once: enough that words repeat, little enough for their ids to stay small.
ENCODED_BYTES = 4 << 20
# Parts that the tokenizer encodes at once.
LEARNED = 20_000

# White space, control and format characters: a space before one of them is no safe place to cut.
_INVISIBLE = "\\s\x00-\x20\x7f-\xa0\u00ad\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u206f\u3000\ufeff"
# The same characters as Arrow's expressions write them.
_UNSAFE = " (?:[\\s\\x00-\\x20\\x7f-\\x{a0}\\x{ad}\\x{1680}\\x{180e}\\x{2000}-\\x{200f}\\x{2028}-\\x{202f}\\x{205f}-\\x{206f}" \
    "\\x{3000}\\x{feff}]|$)"
_SAFE_CUT = re.compile(f" (?=[^{_INVISIBLE}])")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer file; ``folder`` defaults to the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


# Latin words with plain punctuation or single line ends: tokenizers of both kinds begin a new piece wherever
# letters, punctuation and line ends meet, so such a part has the ids of its pieces.
_LETTERS, _MARKS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", ".,;:!?|"
_PLAIN = f"^\\x00?[{_LETTERS}{_MARKS}](?:\n?[{_LETTERS}{_MARKS}])*$"
_PIECE = f"([{_LETTERS}]+|[{_MARKS}]+|\n)"

# The character that stands for each byte in byte-level vocabularies: itself if visible, else one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LEVEL = np.arange(256, dtype="<u4")
_BYTE_LEVEL[[b for b in range(256) if b not in _VISIBLE]] = 256 + np.arange(256 - len(_VISIBLE))


def _takes_pieces_whole(described: dict) -> bool:
    """Whether a tokenizer hands each piece, with the space before it, to its model as it is, byte by byte."""
    cut = described.get("pre_tokenizer") or {}
    apart = re.compile(f"[ {_LETTERS}{_MARKS}]+")
    return (
        cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space", True)
        and not described.get("normalizer") and not described["model"].get("dropout")
        and not any(apart.fullmatch(t["content"]) for t in described.get("added_tokens") or ()))


class Encoder:
    """Encodes texts without special tokens."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Some tokenizers drop white space and mark the ids that end a word instead.
        described = json.loads(tokenizer_json)
        suffix = described["model"].get("end_of_word_suffix")
        self.closing = np.array([i for t, i in self.tokenizer.get_vocab().items() if t.endswith(suffix)], np.uint32) if suffix else None
        self.model = self.tokenizer.model if _takes_pieces_whole(described) else None
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.characters = 0
        self.sizes = self.places = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, parts: list[str]) -> None:
        """Keep the ids of new parts. A leading NUL marks text that had no space before it, as at the start of
        a document; no part begins with one otherwise."""
        column = pa.array(parts, pa.string())
        plain = pc.match_substring_regex(column, _PLAIN)
        # "ab.c" becomes "ab", "\\0.", "\\0c": a mark before every piece, of which the first two bytes go.
        split = pc.split_pattern(pc.utf8_slice_codeunits(
            pc.replace_substring_regex(column.filter(plain), _PIECE, "\x01\0\\1"), 2), "\x01")
        coded = split.flatten().dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if "\0\n" not in self.index:
            self._encode_any(["\0\n"])
        self._encode_plain([p for p in pieces if p not in self.index])
        others = column.filter(pc.invert(plain)).to_numpy(zero_copy_only=False).tolist()
        self._encode_any([p for p in others if p not in self.index])
        counts = split.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        if not (counts > 1).any():
            return
        known = np.fromiter(map(self.index.__getitem__, pieces), np.int64, len(pieces))
        flat = known[coded.indices.to_numpy()][np.repeat(counts > 1, counts)]
        sizes = self.sizes[flat]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.places[flat] - ends + sizes, sizes) + np.arange(ends[-1])]
        totals = np.diff(np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts[counts > 1])])])
        whole = column.filter(plain).filter(pa.array(counts > 1)).to_numpy(zero_copy_only=False).tolist()
        self._keep(whole, totals, ids)

    def _encode_plain(self, pieces: list[str]) -> None:
        """Encode letters and punctuation in one go, a line end between any two. Where neither these nor word
        ends part the ids as expected, piece by piece. A model that takes pieces whole is asked directly."""
        lines = "\n".join(["", *(p[1:] if p[:1] == "\0" else " " + p for p in pieces), ""])
        if self.model:
            spelled = _BYTE_LEVEL[np.frombuffer(lines.encode(), np.uint8)].tobytes().decode("utf-32-le")
            ids, ends = array("I"), array("q", [0])
            for piece in spelled.split(chr(_BYTE_LEVEL[10]))[1:-1]:
                ids.extend([token.id for token in self.model.tokenize(piece)])
                ends.append(len(ids))
            self._keep(pieces, np.diff(np.array(ends)), np.array(ids, np.uint32))
            return
        ids = np.array(self.tokenizer.encode_batch_fast([lines], add_special_tokens=False)[0].ids, np.uint32)
        if self.closing is None:
            ends = np.flatnonzero(ids == ids[0])
            sizes, own = np.diff(ends) - 1, ids[ids != ids[0]]
        else:
            sizes, own = np.diff(np.flatnonzero(np.isin(ids, self.closing)), prepend=-1), ids
        if len(sizes) == len(pieces) and sizes.sum() == len(own):
            self._keep(pieces, sizes, own)
        else:
            self._encode_any(pieces)

    def _encode_any(self, parts: list[str]) -> None:
        texts = [p[1:] if p[:1] == "\0" else " " + p for p in parts]
        if texts:
            found = self.tokenizer.encode_batch([texts], is_pretokenized=True, add_special_tokens=False)[0]
            words = np.array(found.word_ids, np.int64)
            self._keep(parts, np.bincount(words, minlength=len(texts)), np.array(found.ids, np.uint32))

    def _keep(self, parts: list[str], sizes: np.ndarray, ids: np.ndarray) -> None:
        self.characters += sum(map(len, parts))
        self.index.update(zip(parts, range(len(self.index), len(self.index) + len(parts)), strict=True))
        self.sizes = np.concatenate([self.sizes, sizes])
        self.places = np.concatenate([self.places, len(self.ids) + np.cumsum(sizes) - sizes])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str | None] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's begin (one more entry closes the
        last). Null counts as empty."""
        column = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        filled = pc.greater(pc.binary_length(column), 0)
        marked = pc.if_else(filled, pc.binary_join_element_wise("\0", column, ""), None)
        unsafe = pc.match_substring_regex(column, _UNSAFE).to_numpy(zero_copy_only=False)
        cut = pc.split_pattern(marked, " ")
        if unsafe.any():
            own = [_SAFE_CUT.split(t) if u and t else None for t, u in zip(marked.to_pylist(), unsafe, strict=True)]
            cut = pc.if_else(pa.array(unsafe), pa.array(own, cut.type), cut)
        first = np.concatenate([[0], np.cumsum(pc.fill_null(cut.value_lengths(), 0).to_numpy(zero_copy_only=False))])
        coded = cut.flatten().dictionary_encode()
        parts = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.characters > CACHED:
            self._clear()
        new = [p for p in parts if p not in self.index]
        for i in range(0, len(new), LEARNED):
            self._learn([p for p in new[i : i + LEARNED] if p not in self.index])
        known = np.fromiter(map(self.index.__getitem__, parts), np.int64, len(parts))[coded.indices.to_numpy()]
        sizes = self.sizes[known]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.places[known] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[first]


class SharedTokenizer:
    """The contents of a tokenizer file, to be broadcast. Each worker makes one encoder of them and keeps it with all
    the words it has learned from task to task, until other work begins there and Spark drops the broadcast."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.tokenizer_json)
