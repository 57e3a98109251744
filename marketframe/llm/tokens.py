"""Tokenize whole texts with a public tokenizer and cut them into pieces."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import small_batches, text_or_empty

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


#: ASCII marks that always begin a token of their own after a letter or digit.
MARKS = "!#$%&*+,-./:;=?@^_|~()[]{}\""


class _Runs:
    """Ids of numbered words, kept in one array."""

    def __init__(self) -> None:
        self.ids, self.start, self.length = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, length: np.ndarray) -> None:
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
        self.length, self.ids = np.concatenate([self.length, length]), np.concatenate([self.ids, ids])

    def take(self, which: np.ndarray) -> np.ndarray:
        """The ids of the given words, one after another."""
        length = self.length[which]
        upto = np.cumsum(length)
        return self.ids[np.repeat(self.start[which] - (upto - length), length) + np.arange(length.sum())]


class WordTokenizer:
    """Ids of whole texts, each different word tokenized once.

    Right for tokenizers that lower-case, keep each run of ASCII letters together and have no
    tokens that reach over white space or from a letter to a mark, such as the word-end BPE.
    Texts are cut at ASCII spaces and line feeds alone; other white space stays in a word and
    is left to the tokenizer.
    """

    def __init__(self, path: str, most_chars: int = 6 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._most_chars = most_chars
        self._clear()

    def _clear(self) -> None:
        self._numbers: dict[str, int] = {}
        self._parts, self._chars = _Runs(), 0

    def _numbered(self, parts: pa.Array) -> np.ndarray:
        """The number of each of the given stems or marks, after tokenizing those that are new."""
        words, numbers = parts.to_numpy(zero_copy_only=False).tolist(), self._numbers
        new = [w for w in words if w not in numbers]
        if new:
            plain = np.fromiter((w.isascii() and w.isalpha() and w.islower() for w in new), bool, len(new))
            rest = iter(self._tokenizer.encode_batch_fast([w for w, p in zip(new, plain) if not p], add_special_tokens=False))
            tokenize = self._model.tokenize
            ids = [[t.id for t in tokenize(w)] if p else next(rest).ids for w, p in zip(new, plain)]
            length = np.fromiter(map(len, ids), np.int64, len(ids))
            self._parts.add(np.fromiter(chain.from_iterable(ids), np.uint32, length.sum()), length)
            numbers.update(zip(new, range(len(numbers), len(numbers) + len(new))))
            self._chars += sum(map(len, new))
        return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))

    def _split(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Stem and closing marks of each word, since both recur.

        Marks that follow another mark, such as a quote, share its tokens; only after an
        ASCII letter or digit, which no normalization changes, do they stand alone.
        """
        special = pc.match_substring(words, "<|")
        low = pc.if_else(pc.and_not(pc.string_is_ascii(words), special), pc.ascii_lower(words), words)
        stem = pc.utf8_rtrim(low, MARKS)
        apart = pc.and_not(pc.match_substring_regex(stem, "[A-Za-z0-9]$"), special)
        stem = pc.if_else(apart, stem, low)
        tails = [w[n:] for w, n in zip(low.to_numpy(zero_copy_only=False), pc.utf8_length(stem).to_numpy())]
        return stem, pa.array(tails, pa.string())

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        if self._chars > self._most_chars:
            self._clear()
        cut = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        words = cut.flatten().dictionary_encode()
        pairs = [part.dictionary_encode() for part in self._split(words.dictionary)]
        numbers = np.stack([self._numbered(p.dictionary)[p.indices] for p in pairs], axis=1)
        known = _Runs()
        known.add(self._parts.take(numbers.ravel()), self._parts.length[numbers].sum(axis=1))
        which, ends = words.indices.to_numpy(), cut.offsets.to_numpy()
        for start, end in zip(ends, ends[1:]):
            yield known.take(which[start:end])


@cache
def tokenizer_at(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, so that tasks share what it has learnt."""
    return WordTokenizer(path)


def pieces(docs: DataFrame, tokenizer: str, most: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenize each text, add ``end_id`` and cut it into pieces of at most ``most`` ids.

    A null text counts as empty and gives one piece that holds ``end_id`` alone.
    ``ids_crc32`` is the checksum of a piece's ids as little-endian 32-bit numbers.  ``with_ids``
    adds the ``ids`` themselves, and ``copy``, a number that all pieces of one row of ``docs``
    share and no others, so that repeated documents can be told apart.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer_at(tokenizer)
        for batch in small_batches(batches, "text"):
            rows = []
            copies = batch.column("copy").to_pylist()
            for doc_id, copy, ids in zip(batch.column("doc_id").to_pylist(), copies, words.encode_all(batch.column("text").to_pylist())):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), most)):
                    part = ids[start : start + most]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part), copy, part))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            *cells, parts = zip(*rows)
            columns = [pa.array(c, t) for c, t in zip(cells, types)]
            if with_ids:
                ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).view(np.int32))))
            else:
                columns.pop()
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = PIECES + (", copy long, ids array<int>" if with_ids else "")
    names = [c.split()[0] for c in schema.split(", ")]
    rows = docs.select("doc_id", text_or_empty().alias("text"), F.monotonically_increasing_id().alias("copy"))
    return rows.mapInArrow(cut, schema)
