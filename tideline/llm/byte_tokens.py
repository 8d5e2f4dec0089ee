"""Token ids of texts under a byte-level BPE vocabulary, as the tokenizers
library gives them.

A byte-level vocabulary never joins a word with the space before the next one
or with the comma after it, so texts are cut there and the library sees each
distinct piece once. Texts that hold one of the vocabulary's marks (such as an
end-of-text mark), and all texts under other kinds of vocabularies, are encoded
whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from itertools import chain, repeat
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

T = TypeVar("T")

#: A word without white space of any Unicode version, maybe after one space.
PLAIN = re.compile("[ ]?[^\\s\x00-\x20\x7f-\xa0\u180e\u200b-\u200f\u2060\ufeff]+")
_BYTES = np.arange(256)
_PRINTED = (_BYTES > 32) & (_BYTES < 127)
_LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_OTHERS = _PRINTED & ~_LETTERS | (_BYTES == 10)
#: First bytes of characters that are no white space by any Unicode version.
_SOLID = _PRINTED | (_BYTES >= 0xC3) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3, 0xEF])
#: Characters remembered for each piece, on average.
LONGEST = 40
#: Pieces that the library encodes in one go.
LINES = 2000


def read_spec(path: str) -> str:
    """The text of a vocabulary file of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def cut_pieces(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where pieces of UTF-8 texts begin that the library encodes alike alone
    and in their text, and the end of all. ``starts``: each text's first byte."""
    edge = np.zeros(len(data) + 1, bool)
    # A space goes with the character after it.
    at = np.flatnonzero(data[:-1] == 32)
    edge[at[_SOLID[data[at + 1]]]] = True
    edge[starts[starts > 0] - 1] = False
    # Signs, digits and line ends never go with the letter before them.
    at = np.flatnonzero(_OTHERS[data[1:]]) + 1
    last, lead = data[at - 1], data[np.maximum(at - 2, 0)]
    latin = (lead >= 0xC3) & (lead <= 0xC7) & ((lead > 0xC3) | (last != 0x97) & (last != 0xB7))
    edge[at[_LETTERS[last] | latin & (last >= 128)]] = True
    # A single line end stands alone; of several, the last one does.
    at = np.flatnonzero(data[1:-1] == 10) + 1
    edge[at[_PRINTED[data[at - 1]] & _SOLID[data[at + 1]]] + 1] = True
    edge[starts] = edge[-1] = True
    return np.flatnonzero(edge)


class ByteTokenizer:
    """``spec`` is the text of a vocabulary file. With ``marks``, strings of
    special tokens inside texts become those tokens; else they are plain text.
    About ``most`` pieces of text are remembered, some 200 bytes each."""

    def __init__(self, spec: str, marks: bool, most: int = 400_000):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(spec)
        self.library.encode_special_tokens = not marks
        self.library.no_truncation()
        self.library.no_padding()
        rules = json.loads(spec)
        found = [re.escape(t["content"]) for t in rules.get("added_tokens") or [] if marks or not t["special"]]
        self.whole = re.compile("|".join(found) or "(?!)")
        before = rules.get("pre_tokenizer") or {}
        if rules.get("normalizer") or before.get("type") != "ByteLevel" or before.get("add_prefix_space") \
                or not before.get("use_regex", True):
            self.whole = re.compile("")
        self.most = most
        # Spark runs a task on each core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.line_end = self._encode(["\n"])[0]
        self._forget()

    def _forget(self) -> None:
        #: Numbers of known pieces; the ids of all, and where each one's end.
        self.numbers: dict[str, int] = {}
        self.ids, self.ends, self.chars = array("I"), array("q", [0]), 0

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_lines(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain pieces and how many each has: one text of many lines
        takes the library less time than many texts."""
        text = "\n".join(pieces)
        if len(self.line_end) == 1 and not self.whole.search(text):
            ids = np.array(self._encode([text])[0], np.uint32)
            between = ids == self.line_end[0]
            cuts = np.flatnonzero(between)
            if len(cuts) == len(pieces) - 1:
                return ids[~between], np.diff(np.r_[-1, cuts, len(ids)]) - 1
        found = self._encode(pieces)
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)

    def _learn(self, pieces: list[str]) -> np.ndarray:
        """Remember the ids of new pieces; returns the numbers they get."""
        plain = np.fromiter((PLAIN.fullmatch(piece) is not None for piece in pieces), bool, len(pieces))
        order = np.argsort(~plain, kind="stable")
        pieces, n = [pieces[i] for i in order.tolist()], int(plain.sum())
        found = [self._encode_lines(pieces[i:min(i + LINES, n)]) for i in range(0, n, LINES)]
        found += [(np.array(ids, np.uint32), np.array([len(ids)])) for ids in self._encode(pieces[n:])]
        numbers = np.empty(len(pieces), np.int64)
        numbers[order] = np.arange(len(self.numbers), len(self.numbers) + len(pieces))
        self.numbers.update(zip(pieces, numbers[order].tolist()))
        self.ids.frombytes(np.concatenate([ids for ids, _ in found]).tobytes())
        self.ends.frombytes((self.ends[-1] + np.cumsum(np.concatenate([n for _, n in found]))).tobytes())
        self.chars += sum(map(len, pieces))
        return numbers

    def _encode_cut(self, texts: list[str]) -> list[bytes]:
        encoded = [text.encode() for text in texts]
        starts = np.cumsum([0, *map(len, encoded)])
        data = b"".join(encoded)
        edges = cut_pieces(np.frombuffer(data, np.uint8), starts)
        pieces = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)]) \
            .dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        if len(self.numbers) > self.most or self.chars > self.most * LONGEST:
            self._forget()
        numbers = np.fromiter(map(self.numbers.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            numbers[new] = self._learn(distinct[new].tolist())
        ends = np.frombuffer(self.ends, np.int64)
        firsts, sizes = ends[numbers], ends[numbers + 1] - ends[numbers]
        of = pieces.indices.to_numpy()
        sizes = sizes[of]
        after = np.r_[0, np.cumsum(sizes)]
        places = np.repeat(firsts[of] - after[:-1], sizes)
        places += np.arange(len(places))
        ids = np.frombuffer(self.ids, np.uint32)[places].tobytes()
        cuts = (4 * after[np.searchsorted(edges, starts)]).tolist()
        return [ids[first:last] for first, last in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as unsigned 32-bit integers, without added ones."""
        whole = [bool(self.whole.search(text)) for text in texts]
        cut = iter(self._encode_cut([text for text, one in zip(texts, whole) if not one]))
        return [array("I", self._encode([text])[0]).tobytes() if one else next(cut) for text, one in zip(texts, whole)]


def once_in_worker(spark: SparkSession, make: Callable[[], T]) -> Callable[[], T]:
    """For use in tasks: gives what ``make`` makes, which each Python worker
    calls once and keeps for its later tasks of the same job."""
    kept = spark.sparkContext.broadcast({})

    def get() -> T:
        if "made" not in kept.value:
            kept.value["made"] = make()
        return kept.value["made"]

    return get


def token_bytes(spec: str) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    rules = json.loads(spec)
    marks = {t["id"]: t["content"].encode() for t in rules.get("added_tokens") or []}
    words = {i: bytes(of[c] for c in word) for word, i in rules["model"]["vocab"].items() if i not in marks} | marks
    return [words.get(i, b"") for i in range(max(words, default=-1) + 1)]
