"""Find passages of benchmark items inside documents.

A window is 10 consecutive words of an item (a shorter item is one window).
All of a window's words must occur for it to occur, so it is enough to look
for one: its words are ordered by how many documents hold them, and the
rarest is the prefix that documents are matched on. A match says where the
window would have to begin; if it fits between the document's ends, all its
words are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm import textarrays as ta
from tideline.session import ship_package

WINDOW_WORDS = 10
#: Benchmark text searched for in one pass over the documents; more takes
#: more passes, never more memory.
BLOCK_BYTES = 16 << 20


def _word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, each row's first word) by runs of rows."""
    for first, _, data, starts in ta.chunks(texts):
        begins, ends, of_doc = ta.words(data, starts, ta.LETTERS)
        yield first, ta.hashes(data, begins, ends), of_doc


class WindowIndex:
    """The distinct windows of some items, by a word that each must have."""

    def __init__(self, ids: list[str], texts: list[str], length: int):
        found: dict[tuple, set[str]] = {}
        for first, words, of_doc in _word_hashes(pa.array(texts, pa.string())):
            words = words.tolist()
            for k in range(len(of_doc) - 1):
                own = words[of_doc[k]:of_doc[k + 1]]
                for i in range(max(1, len(own) - length + 1) if own else 0):
                    found.setdefault(tuple(own[i:i + length]), set()).add(ids[first + k])
        self.length = length
        self.windows = list(found)
        self.items = [sorted(found[w]) for w in self.windows]
        self.words = np.unique(np.array([x for w in self.windows for x in w], np.uint64))

    def order(self, frequency: dict[int, int]) -> None:
        """File each window under its rarest word. ``frequency``: documents
        with each word (as a signed integer)."""
        rare = dict(zip(self.words.tolist(), [frequency.get(x, 0) for x in self.words.view(np.int64).tolist()]))
        at = [min(range(len(w)), key=lambda i: (rare[w[i]], w[i])) for w in self.windows]
        keys = np.array([w[i] for w, i in zip(self.windows, at)], np.uint64)
        by_key = np.argsort(keys, kind="stable")
        self.keys, self.first = np.unique(keys[by_key], return_index=True)
        self.last = np.append(self.first[1:], len(keys))
        self.window_of, self.offset = by_key, np.array(at, np.int64)[by_key]
        self.sizes = np.array([len(w) for w in self.windows], np.int64)
        self.table = np.zeros((len(self.windows), self.length), np.uint64)
        for i, w in enumerate(self.windows):
            self.table[i, :len(w)] = w
        self.words = None

    def search(self, words: np.ndarray, of_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, first word, window) of every occurrence."""
        if not len(self.keys):
            return (np.zeros(0, np.int64),) * 3
        at = np.searchsorted(self.keys, words)
        at[at == len(self.keys)] = 0
        places = np.flatnonzero(self.keys[at] == words)
        at = at[places]
        n = self.last[at] - self.first[at]
        entry = np.repeat(self.first[at] - np.cumsum(n) + n, n) + np.arange(n.sum())
        begin = np.repeat(places, n) - self.offset[entry]
        row = np.repeat(np.searchsorted(of_doc, places, "right") - 1, n)
        window = self.window_of[entry]
        fits = (begin >= of_doc[row]) & (begin + self.sizes[window] <= of_doc[row + 1])
        row, begin, window = row[fits], begin[fits], window[fits]
        for k in range(self.length):
            same = (self.sizes[window] <= k) | (words[np.minimum(begin + k, len(words) - 1)] == self.table[window, k])
            row, begin, window = row[same], begin[same], window[same]
        return row, begin, window


def _count_words(vocabulary: np.ndarray) -> Callable:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, words, of_doc in _word_hashes(batch.column(0)):
                at = np.searchsorted(vocabulary, words)
                at[at == len(vocabulary)] = 0
                places = np.flatnonzero(vocabulary[at] == words)
                row = np.searchsorted(of_doc, places, "right")
                once = np.unique(row.astype(np.int64) * len(vocabulary) + at[places])
                total += np.bincount(once % len(vocabulary), minlength=len(vocabulary))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary[some].view(np.int64)), pa.array(total[some])],
                                         names=["word", "n"])
    return count


def _mark(index: WindowIndex, id: str) -> Callable:
    def merged(spans: list[tuple[int, int]]) -> list[int]:
        out: list[int] = []
        for begin, end in sorted(spans):
            if out and begin <= out[-1]:
                out[-1] = max(out[-1], end)
            else:
                out += [begin, end]
        return out

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros(len(batch), np.int64)
            spans, items = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for first, words, of_doc in _word_hashes(batch.column(1)):
                sizes[first:first + len(of_doc) - 1] = np.diff(of_doc)
                hits: dict[int, list] = {}
                for row, begin, window in zip(*(x.tolist() for x in index.search(words, of_doc))):
                    hits.setdefault(row, []).append((begin - int(of_doc[row]), window))
                for row, own in hits.items():
                    old = spans[first + row]
                    spans[first + row] = merged([*zip(old[::2], old[1::2]),
                                                 *((b, b + int(index.sizes[w])) for b, w in own)])
                    items[first + row] = sorted({*items[first + row], *(i for _, w in own for i in index.items[w])})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes), pa.array(spans, pa.list_(pa.int64())),
                 pa.array(items, pa.list_(pa.string()))], names=[id, "text", "n_words", "spans", "items"])
    return mark


def _blocks(benchmark: DataFrame, text: str, id: str) -> Iterator[tuple[list[str], list[str]]]:
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.col(id).cast("string"), F.col(text).cast("string")).dropna()
    for item, body in rows.toLocalIterator():
        ids.append(item)
        texts.append(body)
        size += len(body)
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS, text: str = "text",
                  id: str = "doc_id", item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """(id, text, n_words, spans, items) for every row of ``docs``.

    ``spans``: word numbers [begin, end, begin, end, ...] of the parts inside
    any window's occurrence; ``items``: ids (as strings) of the items whose
    windows occur. Words are runs of ASCII letters, digits and non-ASCII
    characters, compared with A-Z lower-cased. Null or empty texts have no
    words and no hits; items with a null id or text are left out, and items
    of the same id count as one. An empty benchmark leaves all spans empty.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id), F.col(text).cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<bigint>").alias("spans"), F.array().cast("array<string>").alias("items"))
    schema = rows.schema
    texts = rows.select("text")
    blocks = 0
    for ids, bodies in _blocks(benchmark, item_text, item_id):
        index = WindowIndex(ids, bodies, length)
        if not index.windows and blocks:
            continue
        counts = texts.mapInArrow(_count_words(index.words), "word long, n long") if index.windows else None
        index.order({r[0]: r[1] for r in counts.groupBy("word").sum("n").collect()} if counts else {})
        rows = rows.mapInArrow(_mark(index, id), schema)
        blocks += 1
    if not blocks:
        index = WindowIndex([], [], length)
        index.order({})
        rows = rows.mapInArrow(_mark(index, id), schema)
    return rows


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"))
    return find_passages(rows, benchmark, id="row").filter(F.size("spans") == 0).select("row.*")
