"""Token counts of texts under a byte-fallback BPE vocabulary.

Pre-tokens (a run of spaces with the word after it) never merge with each
other, so each distinct one is counted once. A batch of them is held as numpy
arrays of symbol ids; every step merges each sequence's pair of lowest rank,
the leftmost of equals, in all sequences at once, until nothing merges. What
counts is the number of symbols that survive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.session import ship_package

SPACE = "▁"
PRE_TOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NEVER = np.int32(2**31 - 1)
#: Counts that a worker remembers before it starts afresh.
MEMORY = 400_000


class MergeTable:
    """Ranks of all symbol pairs of a vocabulary, as sorted arrays."""

    def __init__(self, pieces: dict[str, float]):
        """``pieces``: score of each piece that may come out of a merge; a
        higher score merges first."""
        order = {s: i for i, s in enumerate(sorted(set(pieces.values()), reverse=True))}
        self.ids = {p: i for i, p in enumerate(pieces)}
        for char in sorted({c for p in pieces for c in p} - self.ids.keys()):
            self.ids[char] = len(self.ids)
        self.known = len(pieces)
        found = {}
        for piece, score in pieces.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = (order[score], self.ids[piece])
        self.pairs = np.array(sorted(found), np.int64)
        self.ranks = np.array([found[k][0] for k in sorted(found)] + [NEVER], np.int32)
        self.merged = np.array([found[k][1] for k in sorted(found)] + [-1], np.int32)

    @classmethod
    def from_sentencepiece(cls, path: str) -> MergeTable:
        """Read the vocabulary file of a sentencepiece BPE model."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        return cls({model.id_to_piece(i): model.get_score(i) for i in plain})

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each pair stands in ``ranks`` and ``merged``; the last place
        is for pairs that don't merge."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, keys)
        at[at == len(self.pairs)] = 0
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), at, len(self.pairs)) \
            if len(self.pairs) else np.zeros(len(keys), np.int64)

    def count(self, texts: list[str]) -> np.ndarray:
        """Surviving symbols of each pre-token."""
        out = np.zeros(len(texts), np.int64)
        sizes = np.array([len(t) for t in texts], np.int64)
        low = 0
        for high in (4, 8, 12, 16, 24, 48, 128, 1024, sizes.max(initial=0)):
            rows = np.flatnonzero((sizes > low) & (sizes <= high))
            for part in np.array_split(rows, max(1, len(rows) * high >> 20)):
                if len(part):
                    out[part] = self._merge([texts[i] for i in part], sizes[part])
            low = max(low, high)
        return out

    def _merge(self, texts: list[str], sizes: np.ndarray) -> np.ndarray:
        n, width = len(texts), int(sizes.max())
        inside = np.arange(width) < sizes[:, None]
        symbols = np.full((n, width + 1), -1, np.int32)
        chars = "".join(texts)
        symbols[:, :-1][inside] = np.fromiter((self.ids.get(c, -1) for c in chars), np.int32, len(chars))
        # Unknown characters never merge; each becomes its UTF-8 bytes.
        extra = np.zeros((n, width), np.int64)
        unknown = inside & ((symbols[:, :-1] < 0) | (symbols[:, :-1] >= self.known))
        code = np.zeros((n, width), np.uint32)
        code[inside] = np.frombuffer(chars.encode("utf-32-le", "surrogatepass"), np.uint32)
        width_of = 1 + (code > 0x7F).astype(np.int64) + (code > 0x7FF) + (code > 0xFFFF)
        extra[unknown] = width_of[unknown] - 1
        ranks = np.full((n, width + 1), NEVER, np.int32)
        ranks[:, :-1] = self.ranks[self.look_up(symbols[:, :-1].ravel(), symbols[:, 1:].ravel())].reshape(n, width)
        after = np.tile(np.arange(1, width + 2, dtype=np.int32), (n, 1))
        before = np.tile(np.arange(-1, width, dtype=np.int32), (n, 1))
        left, rows = sizes.astype(np.int64), np.arange(n)
        while len(rows):
            at = ranks[rows].argmin(axis=1)
            going = ranks[rows, at] < NEVER
            rows, at = rows[going], at[going]
            if not len(rows):
                break
            gone = after[rows, at]
            merged = self.merged[self.look_up(symbols[rows, at], symbols[rows, gone])]
            extra[rows, at] = extra[rows, gone] = 0
            symbols[rows, at], ranks[rows, gone] = merged, NEVER
            then = after[rows, gone]
            after[rows, at] = then
            before[rows, np.minimum(then, width)] = at
            ranks[rows, at] = self.ranks[self.look_up(merged, symbols[rows, np.minimum(then, width)])]
            prior = before[rows, at]
            has = prior >= 0
            ranks[rows[has], prior[has]] = self.ranks[self.look_up(symbols[rows[has], prior[has]], merged[has])]
            left[rows] -= 1
        return left + extra.sum(axis=1)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", id: str = "doc_id") -> DataFrame:
    """(id, n_bytes, n_tokens) of every text.

    ``vocabulary``: path of a sentencepiece BPE model, read once on the
    driver. No begin, end or special tokens are added, and their strings in a
    text are ordinary text. Null and empty texts have 0 bytes and 0 tokens;
    repeated rows are counted once each.
    """
    ship_package(docs.sparkSession)
    table = MergeTable.from_sentencepiece(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            sizes, totals = [], []
            for first in range(0, len(batch), 500):
                texts = [t or "" for t in batch.column(1)[first:first + 500].to_pylist()]
                cut = [PRE_TOKEN.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
                if len(known) > MEMORY:
                    known = {}
                new = list(set().union(*cut) - known.keys())
                known.update(zip(new, table.count(new).tolist()))
                totals += [sum(map(known.__getitem__, x)) for x in cut]
                sizes += [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())],
                names=[id, "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id), F.col(text).cast("string").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id}` {kind}, n_bytes long, n_tokens long")
