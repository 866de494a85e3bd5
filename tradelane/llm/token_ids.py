"""Token ids of whole texts, encoded run by run through a cache.

Both kinds of BPE split a text into runs of letters, of digits, of signs and of
white space before they merge symbols.  Runs repeat far more than texts, so each
is encoded once and then looked up.  The runs of many texts are found at once,
from the kinds of their bytes, and only distinct ones become Python objects.

Where a run ends depends on the tokenizer for apostrophes and for characters
that are neither ASCII nor Latin letters.  A word with such a character is looked
up whole: a text may be cut before any space that a non-space character follows.
Texts that hold a special token's string are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Without U+0130, which becomes a letter and a mark in lower case.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ž"
WORD = re.compile(rf" ?[{LETTERS}]+")
DIGITS = re.compile(r" ?[0-9]+")
CUT = re.compile(rb" [!-~]")
SPACE, LETTER, DIGIT, SIGN, ODD = range(5)
KINDS = np.full(256, ODD, np.uint8)
KINDS[33:127] = SIGN
KINDS[ord("'")] = ODD
for _kind, _members in ((SPACE, b"\t\n\r "), (DIGIT, b"0123456789"), (LETTER, bytes(range(65, 91)) + bytes(range(97, 123)))):
    KINDS[list(_members)] = _kind
# Two bytes of each Latin letter beyond ASCII, and the bytes of each space beyond ASCII.
LATIN = np.zeros(1 << 16, bool)
LATIN[[int.from_bytes(chr(c).encode()) for c in range(0xC0, 0x17F) if re.match(f"[{LETTERS}]", chr(c))]] = True
WIDE_SPACES = [chr(c).encode() for c in range(0x80, 0x3001) if chr(c).isspace()]
CACHE_RUNS = 200_000
CACHE_IDS = 1_000_000
CHUNK_BYTES = 1 << 20


def chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of runs of texts with about ``CHUNK_BYTES`` bytes each, one text at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK_BYTES)))
        yield at, to - at
        at = to


def in_chunks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task never holds what it makes of a whole large batch."""
    for batch in batches:
        for at, n in chunks(batch[text]):
            yield batch.slice(at, n)


def run_starts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where runs start in the bytes of texts that start at ``begins``; a word with odd characters is one run."""
    size = len(data)
    ahead = np.append(data, np.zeros(3, np.uint8))
    kind = KINDS[ahead]
    lead = np.flatnonzero((data >= 0xC3) & (data <= 0xC5))
    lead = lead[LATIN[ahead[lead].astype(np.int64) << 8 | ahead[lead + 1]]]
    kind[lead] = kind[lead + 1] = LETTER
    kind = kind[:size]
    first = np.zeros(size, bool)
    first[begins[begins < size]] = True

    starts = first.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    # Of the white space before a run, the last character stands apart; if it is a space, it belongs to the run.
    run = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:]) + 1
    starts[run - 1] = True
    run = run[data[run - 1] == ord(" ")]
    starts[run] = False
    odd = kind == ODD
    if not odd.any():
        return np.flatnonzero(starts)

    # Words start at a space before anything but white space.
    code = ahead[run].astype(np.int64) << 16 | ahead[run + 1].astype(np.int64) << 8 | ahead[run + 2]
    blank = ahead[run] < 32
    for space in WIDE_SPACES:
        blank |= code >> 8 * (3 - len(space)) == int.from_bytes(space)
    words = first
    words[run[~blank] - 1] = True
    at = np.flatnonzero(starts)
    whole = np.logical_or.reduceat(odd, np.flatnonzero(words))
    return at[words[at] | ~whole[np.cumsum(words[at]) - 1]]


class Codes(dict):
    """Numbers runs in the order in which they are first asked for."""

    def __missing__(self, run: bytes) -> int:
        self[run] = code = len(self)
        return code


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids exactly as the tokenizer file does."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.sign = self.tokenizer.encode("*", add_special_tokens=False).ids[-1]
        # What the model sees of a space and of each letter.
        self.symbols = {c: self._symbols(chr(c)) for c in range(0x17F) if WORD.fullmatch(chr(c)) or chr(c) == " "}
        self.codes = Codes()
        # Ids of all known runs in a row, and where those of each run end.
        self.ids, self.ends = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _symbols(self, character: str) -> str:
        normal = self.tokenizer.normalizer
        text = normal.normalize_str(character) if normal else character
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _whole(self, text: str) -> list[int]:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return encoding.ids

    def _numbers(self, runs: list[str]) -> Iterator[list[int]]:
        """Ids of runs of digits, encoded many at a time with a sign before each."""
        for at in range(0, len(runs), 1000):
            ids = self._whole("*" + "*".join(runs[at : at + 1000]))
            # Digits never give the sign's id.
            edges = [*(i for i, id in enumerate(ids) if id == self.sign), len(ids)]
            yield from (ids[a + 1 : b] for a, b in zip(edges, edges[1:]))

    def _learn(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``ids`` and ``ends`` with those of new runs behind them."""
        numbers = self._numbers([run for run in runs if DIGITS.fullmatch(run)])
        found = [
            [token.id for token in self.model.tokenize(run.translate(self.symbols))] if WORD.fullmatch(run)
            else next(numbers) if DIGITS.fullmatch(run) else self._whole(run)
            for run in runs
        ]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) + len(self.ids)
        ids = np.fromiter(chain.from_iterable(found), "<u4", ends[-1] - len(self.ids))
        return np.concatenate([self.ids, ids]), np.concatenate([self.ends, ends])

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Ids of every text; null texts have none."""
        return [ids for at, n in chunks(texts) for ids in self._chunk(texts.slice(at, n))]

    def _chunk(self, texts: pa.Array) -> list[bytes]:
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]]
        edges = edges - edges[0]

        known, codes, starts, at = len(self.codes), [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
        while at < len(data):
            # Only a text of its own is longer than a chunk; it is cut into runs piece by piece.
            cut = CUT.search(data, at + CHUNK_BYTES) if len(data) - at > CHUNK_BYTES else None
            end = cut.start() if cut else len(data)
            first = run_starts(data[at:end], np.maximum(edges - at, 0))
            limits = pa.py_buffer(np.append(first, end - at).astype(np.int32))
            runs = pa.Array.from_buffers(pa.binary(), len(first), [None, limits, pa.py_buffer(data[at:end])]).dictionary_encode()
            distinct = runs.dictionary.to_numpy(zero_copy_only=False)
            numbers = np.fromiter(map(self.codes.__getitem__, distinct), np.int64, len(distinct))
            codes.append(numbers[runs.indices.to_numpy()])
            starts.append(first + at)
            at = end

        fresh = list(islice(reversed(self.codes), len(self.codes) - known))[::-1]
        ids, ends = self._learn([run.decode() for run in fresh]) if fresh else (self.ids, self.ends)
        if len(self.codes) <= CACHE_RUNS and len(ids) <= CACHE_IDS:
            self.ids, self.ends = ids, ends
        else:  # frequent runs come early, so a full cache stays as it is
            for run in fresh:
                del self.codes[run]

        codes = np.concatenate(codes)
        counts = ends[codes + 1] - ends[codes]
        last = np.concatenate(([0], np.cumsum(counts)))
        place = np.repeat(ends[codes] - last[:-1], counts) + np.arange(last[-1])
        found, edges = ids[place], last[np.searchsorted(np.concatenate(starts), edges)].tolist()
        out = [found[a:b].tobytes() for a, b in zip(edges, edges[1:])]
        for special in self.special:
            for i in np.flatnonzero(pc.match_substring(texts, special)):
                out[i] = np.array(self._whole(texts[int(i)].as_py()), "<u4").tobytes()
        return out

    def encode(self, text: str) -> bytes:
        """Ids of one text."""
        return self.encode_all(pa.array([text], pa.string()))[0]


@lru_cache(maxsize=4)
def encoder(path: str) -> WordEncoder:
    """One encoder, with its cache, per file and Python worker."""
    return WordEncoder(path)
