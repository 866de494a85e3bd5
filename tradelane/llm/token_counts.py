"""Token counts by byte-pair merging, without producing ids.

A word starts as its symbols, held in a linked list.  A heap gives the
adjacent pair of lowest rank; merging it takes one symbol away and may bring
two new pairs.  The count is the number of initial symbols minus the merges.
Words repeat, so each worker keeps the counts of words it has seen.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CACHE_WORDS = 500_000


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after all merges, lowest rank first and leftmost among equals."""
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    pairs = zip(symbols, symbols[1:])
    heap = [(ranks[p], i, p) for i, p in enumerate(pairs) if p in ranks]
    heapify(heap)
    left = len(symbols)
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if j >= len(symbols) or (symbols[i], symbols[j]) != pair:
            continue  # one side has been merged since
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        left -= 1
        after[i] = after[j]
        if after[j] < len(symbols):
            before[after[j]] = i
            new = (symbols[i], symbols[after[j]])
            if new in ranks:
                heappush(heap, (ranks[new], i, new))
        if before[i] >= 0:
            new = (symbols[before[i]], symbols[i])
            if new in ranks:
                heappush(heap, (ranks[new], before[i], new))
    return left


class TokenCounter:
    """Counts tokens as the BPE model in a tokenizer file would give them."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {tuple(m): i for i, m in enumerate(merges)}
        self.vocabulary = set(model["vocab"])
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, int] = {}

    def _piece(self, text: str) -> int:
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        total = 0
        for word, _ in self.splitter.pre_tokenize_str(text):
            symbols = [*word[:-1], word[-1] + self.suffix]
            total += merged_length([s for s in symbols if s in self.vocabulary], self.ranks)
        return total

    def count(self, text: str) -> int:
        for special in self.special:
            if special in text:
                parts = text.split(special)
                return len(parts) - 1 + sum(map(self.count, parts))
        total = 0
        # Only tokenizers that drop white space are counted, so any space ends a word.
        for word, times in Counter(text.replace("\n", " ").split(" ")).items():
            if (n := self.known.get(word)) is None:
                n = self._piece(word) if word else 0
                if len(self.known) < CACHE_WORDS:  # frequent words come early, so a full cache stays as it is
                    self.known[word] = n
            total += n * times
        return total


@lru_cache(maxsize=4)
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of each whole text; a null text has none.

    ``tokenizer`` is the path of a BPE file that drops white space and that every
    executor can open.
    """

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        count = counter(tokenizer).count
        return pd.Series([count(t) for t in texts], dtype="int64")

    return tokens(F.coalesce(text, F.lit("")))
