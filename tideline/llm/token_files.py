"""A corpus as token ids in compact binary files, for training programs.

Texts are sorted by id, encoded, and written one after another by the tasks
that hold them; every text ends with an end id. A file holds the ids of whole
texts packed into 64-bit words (see ``word_packing``):

    8 bytes    ``MAGIC``
    4 x int64  number of words, blocks, ids and bytes of the index
    words      64-bit words of packed ids
    offsets    int64 for each block, its first word, and the end
    index      Arrow stream of (id, length in ids) for each text

All numbers are little-endian. A table of the files that were written to the
end says which ones count: a task that is lost midway leaves at most a file
that no row names, and its repetition writes another.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm import word_packing
from tideline.llm.byte_tokens import ByteTokenizer, once_in_worker, read_spec
from tideline.session import materialize, open_storage, ship_package

MAGIC = b"TOKENS01"
#: A file is closed when it has that many ids.
FILE_IDS = 1 << 22
#: Texts encoded in one go.
TEXTS = 256
#: Pieces of text whose ids a worker remembers.
PIECES = 1_500_000


def write_file(path: str, ids: np.ndarray, index: pa.Table) -> None:
    """Write one file; ``path`` may lie on any store that pyarrow reaches."""
    words, offsets = word_packing.encode(ids)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, index.schema) as stream:
        stream.write_table(index)
    tail = sink.getvalue()
    store, place = open_storage(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    with store.open_output_stream(place) as out:
        out.write(MAGIC + np.array([len(words), len(offsets) - 1, len(ids), tail.size], "<i8").tobytes())
        out.write(words.astype("<u8", copy=False))
        out.write(offsets.astype("<i8", copy=False))
        out.write(tail)


class TokenFile:
    """Reads a file's texts, or any of its ids without the ones before."""

    def __init__(self, path: str):
        store, place = open_storage(path)
        self.file = store.open_input_file(place)
        head = self.file.read_at(40, 0)
        if head[:8] != MAGIC:
            raise ValueError(f"not a token file: {path}")
        n_words, n_blocks, self.n_ids, n_tail = np.frombuffer(head[8:], "<i8").tolist()
        at = 40 + 8 * n_words
        self.offsets = np.frombuffer(self.file.read_at(8 * (n_blocks + 1), at), "<i8")
        with pa.ipc.open_stream(self.file.read_at(n_tail, at + 8 * (n_blocks + 1))) as stream:
            self.index = stream.read_all()

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids ``first`` to ``last``, end exclusive; only their blocks are read."""
        out, size = [np.zeros(0, np.uint32)], word_packing.BLOCK
        for at in range(first // size * size, last, word_packing.SLICE):
            begin, end = self.offsets[[at // size, min((at + word_packing.SLICE) // size, -(-last // size))]]
            words = np.frombuffer(self.file.read_at(int(8 * (end - begin)), int(40 + 8 * begin)), "<u8")
            out.append(word_packing.decode(words).astype(np.uint32)[max(0, first - at):last - at])
        return np.concatenate(out)


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end: int, text: str = "text",
                      id: str = "doc_id") -> DataFrame:
    """Write all texts to files in ``folder``, which should be new, in
    ascending order of ``id``; returns (file, place, n_docs, n_ids, start), one
    row for each file, where ``start`` counts the ids of all files before.

    ``vocabulary``: path of a tokenizers file, read once on the driver. Strings
    of special tokens inside texts become those tokens, as is the library's
    default. Null and empty texts are a lone ``end``. Rows without an id come
    first; rows with the same id are all kept, in an order that their texts
    decide. Other columns are ignored; an empty table gives no file.
    """
    ship_package(docs.sparkSession)
    spec = read_spec(vocabulary)
    get_tokenizer = once_in_worker(docs.sparkSession, lambda: ByteTokenizer(spec, marks=True, most=PIECES))
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, number = get_tokenizer(), TaskContext.get().partitionId(), 0
        close, names, ids = np.array([end], np.uint32).tobytes(), [], []
        size = 0

        def finish() -> pa.RecordBatch:
            path = f"{folder}/part-{part:06}-{number:04}-{uuid.uuid4().hex[:8]}.tokens"
            lengths = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
            write_file(path, np.frombuffer(b"".join(ids), np.uint32),
                       pa.table({"id": pa.concat_arrays(names), "length": lengths}))
            return pa.RecordBatch.from_pydict({"file": [path], "place": [part << 32 | number], "n_docs": [len(ids)],
                                               "n_ids": [int(lengths.sum())]})

        for batch in batches:
            first = 0
            for i in range(len(batch)):
                if i % TEXTS == 0:
                    encoded = tokenizer.encode(batch.column(1).slice(i, TEXTS).to_pylist())
                ids.append(encoded[i % TEXTS] + close)
                size += len(ids[-1]) // 4
                if size >= FILE_IDS or i == len(batch) - 1:
                    names.append(batch.column(0).slice(first, i + 1 - first))
                    first = i + 1
                if size >= FILE_IDS:
                    yield finish()
                    number, names, ids, size = number + 1, [], [], 0
        if ids:
            yield finish()

    files = materialize(rows.sort("id", F.xxhash64("text"))
                        .mapInArrow(write, "file string, place long, n_docs long, n_ids long"))
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0).cast("long")))


def read_token_files(files: DataFrame, id_type: str = "long", id: str = "doc_id") -> DataFrame:
    """(id, start, ids) of every text in some ``files`` that were written:
    the number of ids before it, and its ids as unsigned 32-bit integers."""
    ship_package(files.sparkSession)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(i).to_pylist() for i in range(2))):
                file = TokenFile(path)
                ends = np.r_[0, np.cumsum(file.index["length"].to_numpy())]
                first = 0
                while first < len(ends) - 1:
                    last = max(first + 1, int(np.searchsorted(ends, ends[first] + word_packing.SLICE, "right")) - 1)
                    data = pa.py_buffer(file.ids(int(ends[first]), int(ends[last])))
                    cuts = pa.array((ends[first:last + 1] - ends[first]) * 4, pa.int64())
                    ids = pa.Array.from_buffers(pa.large_binary(), last - first, [None, cuts.buffers()[1], data])
                    yield pa.RecordBatch.from_arrays(
                        [file.index["id"].slice(first, last - first).combine_chunks(), pa.array(start + ends[first:last]),
                         ids.cast(pa.binary())], names=[id, "start", "ids"])
                    first = last

    n_files = files.count()
    return files.select("file", "start").repartition(max(1, n_files)) \
        .mapInArrow(read, f"`{id}` {id_type}, start long, ids binary")
