"""Tokens of two vocabularies laid side by side, text by text.

Both vocabularies cut the same bytes. Each token's start falls into one token
of the other side, which an as-of join finds for a batch of texts at once; the
two directions together give every pair of tokens that overlap. Where tokens of
both sides end together, a group ends.

How often two ids meet in the whole corpus tells which pairs belong together.
Texts are gathered into blocks of about ``BLOCK_LINKS`` overlaps. A block sends
each of its distinct pairs once, with a count, and gets the total back, so a
pair that stands in every text costs one row for each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm import keyblocks as kb
from tideline.llm.byte_tokens import ByteTokenizer, once_in_worker, read_spec, token_bytes
from tideline.session import materialize, ship_package

BLOCK_LINKS = 500_000
#: Texts are aligned in batches of about so many characters.
BATCH_CHARS = 1 << 17
#: Pieces of text whose ids a worker remembers.
PIECES = 250_000
#: Per text, besides its id: counts of tokens, groups and overlaps.
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def piece_bytes(model: bytes) -> list[bytes]:
    """The bytes that each id of a sentencepiece vocabulary stands for."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    return [bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]


def _frame(ids: np.ndarray, texts: np.ndarray, widths: np.ndarray) -> tuple[pd.DataFrame, np.ndarray]:
    """Tokens with their text, place and first byte, and where they end."""
    ends = np.cumsum(widths[ids])
    return pd.DataFrame({"start": ends - widths[ids], "text": texts, "place": np.arange(len(ids))}), ends


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens that share a byte of one text. Both frames
    are sorted by ``start``, which counts on from text to text."""
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    in_b = pd.merge_asof(a, b, on="start", by="text", suffixes=("_a", "_b"))
    # Equal starts are in the first join already.
    late = b[~np.isin(b["start"].to_numpy(), a["start"].to_numpy(), assume_unique=True)]
    in_a = pd.merge_asof(late, a, on="start", by="text", suffixes=("_b", "_a"))
    return (np.r_[in_b["place_a"].to_numpy(), in_a["place_a"].to_numpy()],
            np.r_[in_b["place_b"].to_numpy(), in_a["place_b"].to_numpy()])


def group_texts(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, a_names: np.ndarray,
                b_names: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;a3|b2,b3;``, and where each token's name ends.

    ``of_a`` and ``of_b`` are the tokens' ascending group numbers, ``a_names``
    and ``b_names`` the ids in decimal, padded with zero bytes."""
    at_a = np.arange(len(a)) + np.searchsorted(of_b, of_a)
    at_b = np.arange(len(b)) + np.searchsorted(of_a, of_b, "right")
    width = max(a_names.shape[1], b_names.shape[1])
    chars = np.zeros((len(a) + len(b), width + 1), np.uint8)
    chars[at_a, :a_names.shape[1]], chars[at_b, :b_names.shape[1]] = a_names[a], b_names[b]
    chars[at_a, -1] = np.where(np.diff(of_a, append=-1) == 0, ord(","), ord("|"))
    chars[at_b, -1] = np.where(np.diff(of_b, append=-1) == 0, ord(","), ord(";"))
    kept = chars != 0
    return chars[kept].tobytes(), np.cumsum(kept.sum(axis=1))


def _names(n: int) -> np.ndarray:
    names = np.array([str(i) for i in range(n)], "S")
    return names.view(np.uint8).reshape(n, -1)


class Aligner:
    """Aligns batches of texts; ``spec`` and ``model`` are the contents of a
    tokenizers and a sentencepiece vocabulary file."""

    def __init__(self, spec: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = ByteTokenizer(spec, marks=False, most=PIECES), SentencePieceProcessor(model_proto=model)
        self.a_bytes, self.b_bytes = token_bytes(spec), piece_bytes(model)
        self.a_widths, self.b_widths = (np.array([len(x) for x in y]) for y in (self.a_bytes, self.b_bytes))
        self.a_names, self.b_names = _names(len(self.a_bytes)), _names(len(self.b_bytes))

    def align(self, texts: list[str | None]) -> tuple[dict[str, np.ndarray | list[str]], np.ndarray, np.ndarray]:
        """Columns for each text, and the pair of ids (a << 32 | b) of every
        overlap, text by text."""
        ids_a = [np.frombuffer(ids, np.uint32) for ids in self.a.encode([" " + t if t else "" for t in texts])]
        ids_b = [np.array(self.b.encode(t) if t else [], np.uint32) for t in texts]
        for i, text in enumerate(texts):
            whole = (" " + text).encode() if text else b""
            if b"".join(map(self.a_bytes.__getitem__, ids_a[i].tolist())) != whole \
                    or b"".join(map(self.b_bytes.__getitem__, ids_b[i].tolist())) != whole:
                ids_a[i] = ids_b[i] = ids_a[i][:0]
        n, n_a, n_b = len(texts), np.array(list(map(len, ids_a)), np.int64), np.array(list(map(len, ids_b)), np.int64)
        a, b = np.concatenate(ids_a), np.concatenate(ids_b)
        text_a, text_b = np.repeat(np.arange(n), n_a), np.repeat(np.arange(n), n_b)
        frame_a, ends_a = _frame(a, text_a, self.a_widths)
        frame_b, ends_b = _frame(b, text_b, self.b_widths)
        place_a, place_b = overlaps(frame_a, frame_b)
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        groups, edges = group_texts(a, b, np.searchsorted(common, ends_a), np.searchsorted(common, ends_b),
                                    self.a_names, self.b_names)
        edges = np.r_[0, edges][np.r_[0, np.cumsum(n_a + n_b)]]
        text_of = text_a[place_a]
        order = np.argsort(text_of, kind="stable")
        last_a = np.cumsum(n_a)[n_a > 0] - 1
        n_groups = np.zeros(n, np.int64)
        n_groups[n_a > 0] = np.diff(np.searchsorted(common, ends_a[last_a]) + 1, prepend=0)
        hashes = [hashlib.sha256(groups[s:e - 1]).hexdigest() if e > s else ""
                  for s, e in zip(edges[:-1].tolist(), edges[1:].tolist())]
        pairs = a[place_a].astype(np.int64) << 32 | b[place_b]
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": np.bincount(text_of, minlength=n),
                "groups_sha256": hashes}, pairs[order]


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, text: str = "text",
                 id: str = "doc_id") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum).

    ``n_a`` tokens of a byte-level tokenizers vocabulary (a) and ``n_b`` of a
    sentencepiece one (b) cut a space and the text into ``n_groups``, whose ids
    ``groups_sha256`` stands for, and overlap in ``n_links`` pairs of tokens.
    ``count_sum`` adds up how many overlaps of the corpus hold the same two
    ids; ``n_best`` overlaps hold the pair that is the most frequent one of
    their b id, or as frequent as that.

    Strings of special tokens are plain text. Texts that are null or empty, or
    that a vocabulary doesn't give back byte by byte, have no tokens: zeros and
    an empty string. Repeated rows count once each. Both vocabulary files are
    read once, on the driver.
    """
    ship_package(docs.sparkSession)
    spec = read_spec(byte_vocabulary)
    with open(piece_vocabulary, "rb") as file:
        model = file.read()
    get_aligner = once_in_worker(docs.sparkSession, lambda: Aligner(spec, model))
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema[0].dataType.simpleString()

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, parts, size = get_aligner(), TaskContext.get().partitionId() << 32, [], 0

        def finish() -> pa.RecordBatch:
            pairs, places = np.unique(np.concatenate([p[2] for p in parts]), return_inverse=True)
            ids = pa.concat_arrays([p[0] for p in parts])
            one = pa.array([0, len(ids)], pa.int32())
            columns = [np.concatenate([p[1][name] for p in parts]) for name in [*COUNTS, "groups_sha256"]]
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.ListArray.from_arrays(one, ids),
                 *(pa.ListArray.from_arrays(one, pa.array(x)) for x in columns),
                 pa.array([kb.pack(pairs.astype(np.uint64))]),
                 pa.array([kb.planes(np.bincount(places, minlength=len(pairs)).astype(np.int32))]),
                 pa.array([kb.bits(places)])],
                names=["block", "ids", *COUNTS, "groups_sha256", "pairs", "counts", "places"])

        for batch in batches:
            texts = batch.column(1)
            filled = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False) + 1)
            first = 0
            while first < len(texts):
                before = filled[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(filled, before + BATCH_CHARS, "right")))
                columns, pairs = aligner.align(texts[first:last].to_pylist())
                parts.append((batch.column(0).slice(first, last - first), columns, pairs))
                first, size = last, size + len(pairs)
                if size >= BLOCK_LINKS:
                    yield finish()
                    block, parts, size = block + 1, [], 0
        if parts:
            yield finish()

    lists = ", ".join(f"{name} array<long>" for name in COUNTS)
    blocks = materialize(rows.mapInArrow(
        gather, f"block long, ids array<{kind}>, {lists}, groups_sha256 array<string>, pairs binary, counts binary, "
                "places binary"))

    def tell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in kb.rows(batches):
            pairs = kb.unpack(row["pairs"]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(pairs), row["block"])), pa.array(pairs), pa.array(kb.from_planes(row["counts"], np.int32))],
                names=["block", "pair", "n"])

    told = blocks.select("block", "pairs", "counts").mapInArrow(tell, "block long, pair long, n int")
    totals = materialize(told.select("block", "pair", F.sum("n").over(Window.partitionBy("pair")).alias("total")))
    # At most one row for each id of the vocabulary.
    found = totals.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("total").alias("most")).toPandas()
    most = np.zeros(int(found["b"].max()) + 1 if len(found) else 0, np.int64)
    most[found["b"]] = found["most"]

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        row = group.select(["n_links", "places"]).to_pylist()[0]
        answers = answers.sort_by("pair")
        total = answers["total"].to_numpy()
        best = total == most[answers["pair"].to_numpy() & 0xFFFFFFFF]
        places = kb.from_bits(row["places"])
        edges = np.r_[0, np.cumsum(row["n_links"])]
        sums = [np.diff(np.r_[0, np.cumsum(x[places], dtype=np.int64)][edges]) for x in (best, total)]
        flat = [group[name].combine_chunks().flatten() for name in ["ids", *COUNTS, "groups_sha256"]]
        return pa.table([*flat, *map(pa.array, sums)], names=["id", *COUNTS, "groups_sha256", "n_best", "count_sum"])

    schema = ", ".join([f"id {kind}", *(f"{name} long" for name in COUNTS), "groups_sha256 string, n_best long, count_sum long"])
    return blocks.drop("pairs", "counts").groupBy("block").cogroup(totals.groupBy("block")) \
        .applyInArrow(score, schema).withColumnRenamed("id", id)
