"""A Katz backoff word model, learned and applied where the counts are.

Texts are gathered into blocks of about 250,000 tokens. A block asks for
each of its distinct words and word pairs once: the sorted keys are cut into
ranges, and one task merges the counts of one range from all blocks and answers
every block. One of the blocks that hold a pair is told to answer for it: it
adds the pair to what it knows of the first word, and those sums, merged in the
same way, give the word's exact backoff weight under discounts that hold for the
whole corpus.

The probability of a token after another is its Good-Turing discounted share
if the pair was seen, else the first word's backoff weight times the token's
own probability, which in turn backs off to that of an unknown word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm import keyblocks as kb
from tideline.llm import textarrays as ta
from tideline.session import materialize, ship_package

BLOCK_TOKENS = 250_000
#: Keys that one task merges, about.
RANGE_KEYS = 2_000_000
#: Counts above this one are trusted as they are.
TRUSTED = 5
END, START = np.uint64(0x5E0D), np.uint64(0x57A27)


#: What is added up over the seen pairs of a first word: pairs seen 1 to
#: ``TRUSTED`` + 1 times, tokens, and the second words' own probabilities.
SUMS = np.dtype([("times", np.int32, TRUSTED + 1), ("tokens", np.int64), ("singles", np.float32)])
WEIGHTS = np.dtype([("seen", np.float32), ("unseen", np.float32)])


def discounts(times: np.ndarray) -> np.ndarray:
    """Katz's factors for counts 0 to ``TRUSTED`` + 1 and beyond, by
    Good-Turing, from how many pairs were seen 1 to ``TRUSTED`` + 1 times; half
    an observation less where too few counts are there."""
    r = np.arange(TRUSTED + 2, dtype=float)
    n = np.r_[0, times].astype(float)
    factors = np.ones(TRUSTED + 2)
    plain = (r[1:-1] - 0.5) / r[1:-1]
    with np.errstate(all="ignore"):
        rest = (TRUSTED + 1) * n[-1] / n[1]
        turing = ((r[1:-1] + 1) * n[2:] / (r[1:-1] * n[1:-1]) - rest) / (1 - rest)
    good = np.isfinite(turing) & (turing > 0) & (turing < 1)
    factors[1:-1] = np.where(good, turing, plain)
    return factors


def word_chances(counts: np.ndarray, once: int, total: int) -> np.ndarray:
    """Probability of words by their counts among ``total`` tokens. Count 0 is
    the unknown word, with the share of the words seen ``once`` (Good-Turing);
    all words and the unknown one sum to 1."""
    unknown = min(0.5, max(once, 1) / (total + 1)) if total else 1.0
    return np.where(counts > 0, (1 - unknown) * counts / max(total, 1), unknown)


def sum_pairs(first: np.ndarray, counts: np.ndarray, singles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct first words of the pairs with a count, and their ``SUMS``."""
    seen = counts > 0
    counts, singles = counts[seen], singles[seen]
    words, of = np.unique(first[seen], return_inverse=True)
    sums = np.zeros(len(words), SUMS)
    for r in range(TRUSTED + 1):
        sums["times"][:, r] = np.bincount(of[counts == r + 1], minlength=len(words))
    sums["tokens"] = np.bincount(of, counts, len(words))
    sums["singles"] = np.bincount(of, singles, len(words))
    return words, sums


def merge_sums(keys: np.ndarray, sums: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``keys``, which may repeat, its place among the distinct
    ones, and the ``WEIGHTS`` of those: what the discounted count of a seen pair
    and the second word's own probability are multiplied with. The seen pairs
    of a first word and the backoff over all other words sum to 1."""
    every, place = np.unique(keys, return_inverse=True)
    total = np.bincount(place, sums["tokens"], len(every))
    held = total.copy()
    for r in range(TRUSTED):
        held -= (r + 1) * (1 - factors[r + 1]) * np.bincount(place, sums["times"][:, r], len(every))
    left = np.where(total > 0, np.maximum(1 - held / np.maximum(total, 1), 1 / (total + 1)), 1.0)
    weights = np.zeros(len(every), WEIGHTS)
    weights["seen"] = np.divide(1 - left, held, out=np.zeros_like(held), where=total > 0)
    weights["unseen"] = left / np.maximum(1 - np.bincount(place, sums["singles"], len(every)), 1e-12)
    return place, weights


def pair_chances(counts: np.ndarray, singles: np.ndarray, weights: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """log10 P(second | first) of pairs, 0 counts included, given the second
    words' own probabilities and the first words' ``WEIGHTS``."""
    kept = counts * factors[np.minimum(counts, TRUSTED + 1)]
    return np.log10(np.where(counts > 0, kept * weights["seen"], singles * weights["unseen"].astype(float)))


def _gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: distinct words, and each token's place among them."""
    number, parts, size = TaskContext.get().partitionId() << 32, [], 0

    def block() -> pa.RecordBatch:
        words, places = np.unique(np.concatenate([p[2] for p in parts]), return_inverse=True)
        ids = pa.concat_arrays([p[0] for p in parts])
        learned, sizes = np.concatenate([p[1] for p in parts]), np.concatenate([p[3] for p in parts])
        one = pa.array([0, len(ids)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.ListArray.from_arrays(one, ids), pa.array([learned.tobytes()]),
             pa.array([sizes.astype(np.int32).tobytes()]), pa.array([kb.pack(words)]),
             pa.array([kb.bits(places)]), pa.array([len(places)])],
            names=["block", "ids", "learned", "sizes", "words", "places", "n_tokens"])

    for batch in batches:
        for first, last, data, starts in ta.chunks(batch.column(1)):
            begins, ends, of_doc = ta.words(data, starts, ta.SPACED)
            tokens = np.insert(ta.hashes(data, begins, ends), of_doc[1:], END)
            own = batch.slice(first, last - first)
            parts.append((own.column(0), own.column(2).to_numpy(zero_copy_only=False).astype(bool), tokens,
                          np.diff(of_doc) + 1))
            size += len(tokens)
            if size >= BLOCK_TOKENS:
                yield block()
                number, parts, size = number + 1, [], 0
    if parts:
        yield block()


class Block:
    """One block's arrays: ``places`` of its tokens among its ``words``."""

    def __init__(self, row: dict):
        self.learned = np.frombuffer(row["learned"], bool)
        self.sizes = np.frombuffer(row["sizes"], np.int32)
        self.words, self.places = kb.unpack(row["words"]), kb.from_bits(row["places"], np.int32)
        self.taught = np.repeat(self.learned, self.sizes)
        self.begins = np.cumsum(self.sizes) - self.sizes

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs, each token's place among them, and each pair's first
        word and the place of its second one."""
        tokens = self.words[self.places]
        before = np.roll(tokens, 1)
        before[self.begins] = START
        keys, one, places = np.unique(ta.mix(before * np.uint64(3) + tokens), return_index=True, return_inverse=True)
        return keys, places, before[one], self.places[one]

    def firsts(self) -> np.ndarray:
        """All words that a pair can begin with, sorted."""
        return np.unique(np.r_[self.words, START])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.begins)


_WORDS = "range int, block long, keys binary, counts binary"
_FIRSTS = "range int, block long, keys binary, sums binary"
_ANSWER = "range int, block long, answer binary"


def _joined(group: pa.Table, name: str, kind: type | np.dtype) -> np.ndarray:
    return np.concatenate([kb.from_planes(x, kind) for x in group.column(name).to_pylist()])


def _answer(group: pa.Table, keys: list[np.ndarray], values: np.ndarray, **once: object) -> pa.Table:
    """An answer to each block that asked; ``once`` goes with the first."""
    write = kb.planes if values.dtype == WEIGHTS else kb.bits
    answer = pa.array([write(x) for x in np.split(values, np.cumsum([len(k) for k in keys])[:-1])], pa.binary())
    table = pa.table({"range": group.column("range"), "block": group.column("block"), "answer": answer})
    for name, value in once.items():
        kind = pa.binary() if isinstance(value, bytes) else pa.list_(pa.int64())
        table = table.append_column(name, pa.array([value] + [None] * (len(keys) - 1), kind))
    return table


def _merge_words(group: pa.Table) -> pa.Table:
    """Counts of one range of words; ``facts``: words, words seen once, tokens."""
    keys = [kb.unpack(k) for k in group.column("keys").to_pylist()]
    every, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, _joined(group, "counts", np.uint32), len(every)).astype(np.int64)
    return _answer(group, keys, total[place], facts=[int((total > 0).sum()), int((total == 1).sum()), int(total.sum())])


def _merge_pairs(group: pa.Table) -> pa.Table:
    """Counts of one range of pairs, doubled, and 1 more for the one block that
    answers for the pair; ``facts``: pairs seen 1 to ``TRUSTED`` + 1 times."""
    keys = [kb.unpack(k) for k in group.column("keys").to_pylist()]
    every, one, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    total = np.bincount(place, _joined(group, "counts", np.uint32), len(every)).astype(np.int64)
    told = 2 * total[place]
    told[one] += 1
    return _answer(group, keys, told, facts=np.bincount(total[total <= TRUSTED + 1], minlength=TRUSTED + 2)[1:].tolist())


def _merge_firsts(factors: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """Weights of one range of first words, for the blocks that asked."""
    def merge(group: pa.Table) -> pa.Table:
        keys = [kb.unpack(k) for k in group.column("keys").to_pylist()]
        place, weights = merge_sums(np.concatenate(keys), _joined(group, "sums", SUMS), factors)
        return _answer(group, keys, weights[place])
    return merge


def _counts(parts: list[dict] | None) -> np.ndarray:
    """All counts sent to one block, in the order of its keys."""
    found = [kb.from_bits(x["answer"]) for x in sorted(parts or [], key=lambda x: x["range"])]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _facts(answers: DataFrame, n: int) -> list[int]:
    return [x or 0 for x in answers.agg(*(F.sum(F.col("facts")[k]) for k in range(n))).first()]


def score_texts(docs: DataFrame, learned: Column, text: str = "text", id: str = "doc_id") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, vocabulary, base_score, score).

    The model learns from the rows for which ``learned`` is true and scores
    all rows. Tokens are the words between white space with A-Z lower-cased,
    and one end; ``n_known`` of them occur in the ``train_tokens`` tokens
    learned from, which are ``vocabulary`` different ones. ``base_score`` adds
    up log10((c + 0.1) / (train_tokens + 0.1 * (vocabulary + 1))) over a
    text's tokens, ``score`` their log10 probability under the backoff model.
    Null and empty texts are one end. Repeated rows count once each. If no row
    is learned from, every word is unknown.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"),
                       F.coalesce(learned, F.lit(False)).alias("learned"))
    kind = rows.schema[0].dataType.simpleString()
    blocks = materialize(rows.mapInArrow(
        _gather, f"block long, ids array<{kind}>, learned binary, sizes binary, words binary, places binary, n_tokens long"),
        key="block")
    size = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    ranges = max(1, int(size // RANGE_KEYS))

    def ask_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in kb.rows(batches):
            block = Block(row)
            counts = np.bincount(block.places[block.taught], minlength=len(block.words))
            yield kb.requests(row["block"], ranges, block.words, counts=counts.astype(np.uint32))

    cut = blocks.drop("ids", "n_tokens")
    words = materialize(cut.mapInArrow(ask_words, _WORDS).groupBy("range")
                        .applyInArrow(_merge_words, f"{_ANSWER}, facts array<long>"))
    vocabulary, once, total = _facts(words, 3)

    def ask_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in kb.rows(batches):
            block = Block(row)
            keys, places, _, _ = block.pairs()
            counts = np.bincount(places[block.taught], minlength=len(keys)).astype(np.uint32)
            yield kb.requests(row["block"], ranges, keys, counts=counts)

    pairs = materialize(cut.mapInArrow(ask_pairs, _WORDS).groupBy("range")
                        .applyInArrow(_merge_pairs, f"{_ANSWER}, facts array<long>"))
    factors = discounts(np.array(_facts(pairs, TRUSTED + 1)))

    def ask_firsts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in kb.rows(batches):
            block = Block(row)
            _, _, first, second = block.pairs()
            told, singles = _counts(row["pairs"]), word_chances(_counts(row["counts"]), once, total)
            own = told % 2 == 1
            known, sums = sum_pairs(first[own], told[own] // 2, singles[second[own]])
            firsts = block.firsts()
            every = np.zeros(len(firsts), SUMS)
            every[np.searchsorted(firsts, known)] = sums
            yield kb.requests(row["block"], ranges, firsts, sums=every)

    answered = [kb.collected(words, "counts"), kb.collected(pairs, "pairs")]
    firsts = materialize(cut.join(answered[0], "block").join(answered[1], "block").mapInArrow(ask_firsts, _FIRSTS)
                         .groupBy("range").applyInArrow(_merge_firsts(factors), _ANSWER))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                row = one.drop_columns(["ids"]).to_pylist()[0]
                block = Block(row)
                counts_of = _counts(row["counts"])
                counts = counts_of[block.places]
                base = np.log10((counts + 0.1) / (total + 0.1 * (vocabulary + 1)))
                _, places, first, second = block.pairs()
                weights = kb.answers(row["weights"], WEIGHTS)[np.searchsorted(block.firsts(), first)]
                chance = pair_chances(_counts(row["pairs"]) // 2, word_chances(counts_of, once, total)[second],
                                      weights, factors)[places]
                yield pa.RecordBatch.from_arrays(
                    [one.column("ids").flatten(), pa.array(block.sizes.astype(np.int64)),
                     pa.array(block.per_text((counts > 0).astype(np.int64))), pa.array(block.per_text(base)),
                     pa.array(block.per_text(chance))], names=["id", "n_tokens", "n_known", "base_score", "score"])

    out = blocks.join(answered[0], "block").join(answered[1], "block") \
        .join(kb.collected(firsts, "weights"), "block").mapInArrow(score, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return out.select(F.col("id").alias(id), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                      F.lit(vocabulary).cast("long").alias("vocabulary"), "base_score", "score")
