"""Encoding whole texts with a public tokenizer, one distinct piece at a time.

Byte-pair tokenizers work on each word by itself. A text is therefore cut
before single spaces, where no word of the tokenizer can run across. The pieces
of a batch are found by column, and every distinct piece is encoded by the
``tokenizers`` library only once per worker. The ids are those of encoding the
whole text, at a fraction of the cost, because a corpus repeats its words.
"""

from __future__ import annotations

import json
from array import array
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

from aerolake.llm.words import text_bytes

# Distinct pieces a worker remembers before it forgets the rare ones (about 100 MB).
MAX_PIECES = 500_000

# Marks that may close a word. None of them can join the word's own tokens.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

# Characters of new pieces that are encoded in one call.
_CALL_CHARS = 200_000

# A space followed by white space belongs to the run before it: ASCII white space by its
# byte, other by its two or three bytes.
_ENDS_RUN = np.ones(256, bool)
_ENDS_RUN[[*range(9, 14), *range(28, 33)]] = False
_WIDE_SPACES = np.array([int.from_bytes(chr(c).encode().ljust(3, b"\0")) for c in range(128, 0x3001)
                         if chr(c).isspace() or c == 0x180E])
_WIDE_FIRST = np.zeros(256, bool)
_WIDE_FIRST[_WIDE_SPACES >> 16] = True

# The letters by which byte-level tokenizers write bytes: printable ones stand
# for themselves, the others follow from 256 on in their order.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class _Known(dict):
    """A mapping that computes what it lacks."""

    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value


class TextEncoder:
    """Token ids, and where asked character spans, of whole texts.

    A text that holds the string of a special token is encoded as a whole, and
    the string becomes that token, as the library does by default.
    The space in front of a word is part of its piece.
    """

    def __init__(self, tokenizer_json: str, spans: bool = False, max_pieces: int = MAX_PIECES):
        from tokenizers import Tokenizer

        parts = json.loads(tokenizer_json)
        self.special = [t["content"] for t in parts.get("added_tokens") or []]
        # What runs after the model would only add tokens or trim the spans of white space.
        self.tokenizer = Tokenizer.from_str(json.dumps(parts | {"post_processor": None}))
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.lead = "" if drops_white_space(tokenizer_json) else _BYTE_LETTERS[32]
        self.spans = spans
        self.max_pieces = max_pieces
        self._start_anew()

    def _start_anew(self) -> None:
        self.known: dict[str, int] = {}  # code of each piece
        self.words, self.marks = _Known(self._word), _Known(self._ids)
        self.ids = array("I")
        self.first, self.last = array("I"), array("I")  # character spans inside a piece
        self.begin, self.count, self.chars = (np.zeros(0, np.int64) for _ in range(3))
        self.uses = np.zeros(0, np.int64)  # of each piece since pieces were last forgotten

    def _forget(self) -> None:
        """Keep only the pieces used more than once, or none if those are too many as well."""
        keep, known, begin, count, chars = self.uses > 1, self.known, self.begin, self.count, self.chars
        of_ids = self.ids, self.first, self.last
        self._start_anew()
        if 2 * keep.sum() > self.max_pieces:
            return
        self.known = {piece: code for code, piece in enumerate(p for p, kept in zip(known, keep.tolist()) if kept)}
        begin, self.count, self.chars = begin[keep], count[keep], chars[keep]
        self.begin = np.cumsum(self.count) - self.count
        at = np.repeat(begin - self.begin, self.count) + np.arange(self.count.sum())
        for new, old in zip((self.ids, self.first, self.last), of_ids):
            if len(old):
                new.frombytes(np.frombuffer(old, old.typecode)[at].tobytes())
        self.uses = np.zeros(len(self.known), np.int64)

    def _learn(self, new: list[str]) -> None:
        """Encode pieces not met before and give them the next codes."""
        begin, count = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        left = range(len(new)) if self.spans else self._learn_words(new, begin, count)
        joined = []
        for i in left:
            if new[i].startswith(" ") and not self._has_special(new[i]):
                joined.append(i)
            else:
                self._learn_joined(new, [i], begin, count)
        width = np.fromiter((len(new[i]) for i in joined), np.int64, len(joined))
        ends, at = np.cumsum(width), 0
        while at < len(joined):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] - width[at] + _CALL_CHARS)))
            self._learn_joined(new, joined[at:to], begin, count)
            at = to
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.begin, self.count = np.append(self.begin, begin), np.append(self.count, count)
        self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        self.chars = np.append(self.chars, np.fromiter(map(len, new), np.int64, len(new)))

    def _learn_words(self, new: list[str], begin: np.ndarray, count: np.ndarray) -> list[int]:
        """Encode those pieces that are one word and marks after it; return the places of the others.

        The tokenizer takes a word as one unit if it has letters only, also when normalised."""
        words = [piece.rstrip(_MARKS).removeprefix(" ") for piece in new]
        letters = [word.isalpha() for word in words]
        normal = [word for word, plain in zip(words, letters) if plain]
        if self.normalizer is not None and normal:
            normal = self.normalizer.normalize_str(" ".join(normal)).split(" ")
            letters = np.array(letters)
            letters[letters] = [word.isalpha() for word in normal]
            normal = [word for word in normal if word.isalpha()]
        places = np.flatnonzero(letters).tolist()
        ids, known, ends, start = self.ids, self.words, [], len(self.ids)
        for i, word in zip(places, normal):
            piece = new[i]
            spaced = piece[0] == " "
            ids.extend(known[self.lead + word if spaced else word])
            if not piece[-1].isalpha():
                ids.extend(self.marks[piece[len(words[i]) + spaced:]])
            ends.append(len(ids))
        begin[places] = [start, *ends[:-1]] if ends else []
        count[places] = np.diff(ends, prepend=start)
        return np.flatnonzero(~np.asarray(letters, bool)).tolist()

    def _word(self, word: str) -> array:
        """Ids of a normalised word, straight from the tokenizer's model: its split pattern need not run."""
        if not word.isascii():
            lead = self.lead if self.lead and word.startswith(self.lead) else ""
            word = lead + word[len(lead):].encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [t.id for t in self.model.tokenize(word)])

    def _ids(self, text: str) -> array:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _learn_joined(self, new: list[str], places: list[int], begin: np.ndarray, count: np.ndarray) -> None:
        """Encode some of the pieces end to end, in one call."""
        pieces = [new[i] for i in places]
        starts = np.cumsum([0, *map(len, pieces[:-1])])
        e = self.tokenizer.encode("".join(pieces), add_special_tokens=False)
        spans = np.fromiter(chain.from_iterable(e.offsets), np.int64, 2 * len(e)).reshape(-1, 2)
        piece = np.searchsorted(starts, spans[:, 0], side="right") - 1
        counts = np.bincount(piece, minlength=len(places))
        begin[places] = len(self.ids) + np.cumsum(counts) - counts
        count[places] = counts
        self.ids.frombytes(np.array(e.ids, np.uint32).tobytes())
        if self.spans:
            for stored, ends in zip((self.first, self.last), (spans - starts[piece, None]).T):
                stored.frombytes(ends.astype(np.uint32).tobytes())

    def _has_special(self, text: str) -> bool:
        return any(token in text for token in self.special)

    def _pieces(self, texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts in order, and how many each text has."""
        data, starts = text_bytes(pa.array(texts, pa.large_string()))
        n = len(data)
        padded = np.append(data, np.zeros(3, np.uint8))
        cut = np.append((data == 32) & _ENDS_RUN[padded[1:n + 1]], False)
        wide = np.flatnonzero(cut[:n] & _WIDE_FIRST[padded[1:n + 1]])
        if len(wide):
            a, b, c = (padded[wide + k].astype(np.int64) for k in (1, 2, 3))
            cut[wide] = ~np.isin(a << 16 | b << 8 | np.where(a < 0xE0, 0, c), _WIDE_SPACES)
        cut[starts[1:] - 1] = False  # a space that ends a text
        for i, text in enumerate(texts):
            if text and self._has_special(text):
                cut[starts[i]:starts[i + 1]] = False
        cut[starts] = True
        cut[n] = False
        begins = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(np.append(begins, n)), pa.py_buffer(data))
        return pieces, np.diff(np.searchsorted(begins, starts))

    def _codes(self, pieces: pa.Array) -> np.ndarray:
        """Codes of pieces, learning those not met before."""
        distinct = pieces.dictionary_encode()
        names = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        codes = np.fromiter(map(self.known.get, names, repeat(-1)), np.int64, len(names))
        new = np.flatnonzero(codes < 0)
        if len(new):
            codes[new] = np.arange(len(new)) + len(self.known)
            self._learn([names[i] for i in new.tolist()])
        return codes[distinct.indices.to_numpy()]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end (uint32) and the number of ids of each.

        A null text has no ids.
        """
        ids, counts, _, _ = self._encode(texts)
        return ids, counts

    def encode_with_spans(self, texts):
        """As ``encode``, with the first character of each token in its text
        and the character after its last."""
        return self._encode(texts)

    def _encode(self, texts):
        if len(self.begin) > self.max_pieces:
            self._forget()
        found, pieces = self._pieces(texts)
        codes = self._codes(found)
        self.uses += np.bincount(codes, minlength=len(self.uses))
        n = self.count[codes]
        ends = np.cumsum(n)
        total = int(ends[-1]) if len(ends) else 0
        ends_of_texts = np.concatenate([[0], ends])[np.cumsum(pieces)]
        counts = np.diff(ends_of_texts, prepend=0)
        if not total:
            none = np.zeros(0, np.int64)
            return np.zeros(0, np.uint32), counts, none, none
        at = np.repeat(self.begin[codes] - (ends - n), n) + np.arange(total)
        ids = np.frombuffer(self.ids, np.uint32)[at]
        if not self.spans:
            return ids, counts, None, None
        # A piece starts where the pieces before it in its text end.
        width = self.chars[codes]
        start = np.cumsum(width) - width
        firsts = np.cumsum(pieces) - pieces
        of_text = np.repeat(start[np.minimum(firsts, len(start) - 1)], pieces)
        shift = np.repeat(start - of_text, n)
        return (ids, counts, shift + np.frombuffer(self.first, np.uint32)[at],
                shift + np.frombuffer(self.last, np.uint32)[at])


def drops_white_space(tokenizer_json: str) -> bool:
    """Whether the tokenizer keeps only what its word pattern matches."""
    split = json.loads(tokenizer_json).get("pre_tokenizer") or {}
    return any(p.get("type") == "Split" and p.get("behavior") == "Removed"
               for p in split.get("pretokenizers", [split]))


_ENCODERS: dict[tuple[int, bool], TextEncoder] = {}


def worker_encoder(tokenizer_json: str, spans: bool = False) -> TextEncoder:
    """The worker's encoder for this tokenizer, kept between tasks."""
    key = (hash(tokenizer_json), spans)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(tokenizer_json, spans)
    return _ENCODERS[key]
