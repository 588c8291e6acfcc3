"""Counting the tokens of texts under a word-level byte-pair encoding.

Only the count is wanted, so no token ids are built. The distinct words of a batch stand side by
side in one flat array of symbols. Each round looks up all neighbouring pairs at once, finds every
word's lowest-ranked pair, and merges it wherever it occurs in that word. Words without a known pair
leave the array; what is left of a word then is its number of tokens.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.llm.text import map_slices, texts_of

# Words whose counts a Python worker remembers between batches.
REMEMBERED_WORDS = 1_000_000
_NONE = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves, all other bytes for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEncoding:
    """The merge table, text rules and special strings of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, characters = content["model"], byte_characters()
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.inner = np.array([vocabulary[c] for c in characters])
        self.last = np.array([vocabulary[c + suffix] for c in characters])
        self.size = len(vocabulary)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges])
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges])[order]
        self.split = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.special = [t["content"] for t in content["added_tokens"]]
        self.counts: dict[str, int] = {}

    def symbols_left(self, tokens: list[bytes]) -> np.ndarray:
        """The number of symbols that every non-empty word ends up with."""
        lengths = np.array([len(t) for t in tokens], np.int64)
        text = np.frombuffer(b"".join(tokens), np.uint8)
        ends = np.cumsum(lengths) - 1
        symbols = self.inner[text]
        symbols[ends] = self.last[text[ends]]
        owner = np.repeat(np.arange(len(tokens)), lengths)
        left = np.zeros(len(tokens), np.int64)
        while len(owner):
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            ranks = np.where((self.pairs[at] == keys) & (owner[1:] == owner[:-1]), self.ranks[at], _NONE)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(np.append(ranks, _NONE), first)
            sizes = np.diff(np.append(first, len(owner)))
            over = best == _NONE
            left[owner[first[over]]] = sizes[over]
            hits = np.flatnonzero((ranks != _NONE) & (ranks == np.repeat(best, sizes)[:-1]))
            # Of overlapping pairs ("aaa"), every other one is merged, from the left.
            begins = np.diff(hits, prepend=-2) != 1
            nth = np.arange(len(hits)) - np.maximum.accumulate(np.where(begins, np.arange(len(hits)), 0))
            hits = hits[nth % 2 == 0]
            symbols[hits] = self.merged[at[hits]]
            keep = np.repeat(~over, sizes)
            keep[hits + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return left

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of every text; a special string inside a text is one token."""
        if len(self.counts) > REMEMBERED_WORDS:
            self.counts.clear()
        cut = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        pattern = regex.compile(self.split)
        found, extra = [], []
        for text in texts:
            parts = cut.split(text) if cut else [text]
            tokens: list[str] = []
            for part in parts:
                # One letter at a time: a final capital sigma is lower-cased like any other.
                tokens += pattern.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
            found.append(tokens)
            extra.append(len(parts) - 1)
        new = list({t for tokens in found for t in tokens if t not in self.counts})
        if new:
            self.counts.update(zip(new, self.symbols_left([t.encode() for t in new]).tolist()))
        return [sum(map(self.counts.__getitem__, tokens)) + n for tokens, n in zip(found, extra)]


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of tokens of every text under the tokenizer file at the path ``tokenizer``.

    The file is read on the driver only, and its tables, whose size the vocabulary fixes, are
    broadcast. Returns one row per input row: the id, ``n_bytes`` (UTF-8) and ``n_tokens``. Null and
    empty texts have none. Ids may be null or repeated, other columns are ignored.
    """
    encoding = docs.sparkSession.sparkContext.broadcast(WordEncoding(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column("text"))
            counts = encoding.value.count([t.decode() for t in texts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array([len(t) for t in texts], pa.int64()), pa.array(counts, pa.int64())], [id_col, "n_bytes", "n_tokens"]
            )

    source = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_slices(source, run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long")
