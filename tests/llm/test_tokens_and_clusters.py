"""Token files, token alignment and vector clusters against plain versions of
themselves, on small tables with null, empty, repeated and awkward rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tideline.llm import byte_tokens, centroids, token_alignment, token_files, word_packing
from tideline.session import new_work_dir

TEXTS = [None, "", " ", "one", "Two words, it's", "Two words, it's", "a  <|endoftext|>  b <|endoftext|>'s", "</s> <0x41>",
         "  a\n b\t c d​x 's\x1c \x1c a \x85 b\x00c", "漢字 漢字。", "a▁b", "é²3 ½5. naïve... 😀" * 3,
         " ".join(random.Random(1).choices(["water", "level", "überall", "x1,", "rises.\n"], k=9000)), "ab" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """The columns after the text clash with names used inside."""
    rows = [(i, t, "n", 0.5, [1]) for i, t in enumerate(TEXTS)] + [(3, "one", "n", 0.5, [1])]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, start double, ids array<int>").repartition(3)


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def libraries(vocabularies):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    marked, plain = (Tokenizer.from_file(vocabularies[0]) for _ in range(2))
    plain.encode_special_tokens = True
    spec = byte_tokens.read_spec(vocabularies[0])
    return {True: (marked, byte_tokens.ByteTokenizer(spec, True)), False: (plain, byte_tokens.ByteTokenizer(spec, False)),
            "pieces": SentencePieceProcessor(model_file=vocabularies[1])}


@settings(max_examples=300, deadline=None, derandomize=True)
@given(text=st.text(max_size=60) | st.text("aé ß.'st\n\t3²<|>_", max_size=60), marks=st.booleans())
def test_pieces_encode_like_whole_texts(libraries, text, marks):
    library, own = libraries[marks]
    for some in (text, f"{text} <|endoftext|> {text}"):
        assert np.frombuffer(own.encode([some])[0], np.uint32).tolist() == library.encode(some, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None, derandomize=True)
@given(texts=st.lists(st.text("aÉ×ß.'s7\n\t \u3000", max_size=9), max_size=9), marks=st.booleans())
def test_texts_encoded_together_stay_apart(libraries, texts, marks):
    library, own = libraries[marks]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in own.encode(texts)] == expected


def test_new_words_reach_the_library_in_few_texts(vocabularies):
    own, given = byte_tokens.ByteTokenizer(byte_tokens.read_spec(vocabularies[0]), True), []
    encode = own.library.encode_batch_fast

    class Counted:
        def encode_batch_fast(self, texts, **more):
            given.extend(texts)
            return encode(texts, **more)

    own.library = Counted()
    own.encode([" ".join(f"{'xyz' * (i % 7)}{chr(97 + i % 26)}{chr(97 + i // 26)}," for i in range(600))])
    assert len(given) < 10


@settings(max_examples=200, deadline=None, derandomize=True)
@given(numbers=st.lists(st.integers(0, 3) | st.integers(0, 70_000) | st.integers(2**59, 2**64 - 1), max_size=90),
       times=st.sampled_from([1, 40]))
def test_packed_numbers_come_back(numbers, times):
    numbers = np.array(numbers * times, np.uint64)
    words, offsets = word_packing.encode(numbers)
    assert word_packing.decode(words).tolist() == numbers.tolist()
    assert len(offsets) == -(-len(numbers) // word_packing.BLOCK) + 1 and offsets[-1] == len(words)
    last = word_packing.decode(words[offsets[-2]:]) if len(numbers) else numbers
    assert last.tolist() == numbers[(len(offsets) - 2) * word_packing.BLOCK:].tolist() or not len(numbers)


def test_small_numbers_share_words():
    assert [len(word_packing.encode(np.full(600, x))[0]) for x in (1, 1000, 50_000)] == [10, 100, 200]


def test_token_files(spark, docs, vocabularies, libraries, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 500)
    files = token_files.write_token_files(docs, vocabularies[0], new_work_dir(spark, "test"), end=7)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    start, expected = 0, []
    for i, text in sorted([*enumerate(TEXTS), (3, "one")], key=lambda x: x[0]):
        ids = libraries[True][0].encode(text or "", add_special_tokens=False).ids + [7]
        expected.append((i, start, ids))
        start += len(ids)
    assert [(r[0], r[1], np.frombuffer(r[2], np.uint32).tolist()) for r in found] == expected
    assert files.count() > 1
    path = max(files.collect(), key=lambda r: r["n_ids"])["file"]
    file = token_files.TokenFile(path)
    every = file.ids(0, file.n_ids)
    for first, last in ((0, 1), (1000, 1030), (file.n_ids - 3, file.n_ids), (5, 5)):
        assert (file.ids(first, last) == every[first:last]).all()


def test_token_files_of_nothing(spark, docs, vocabularies):
    files = token_files.write_token_files(docs.limit(0), vocabularies[0], new_work_dir(spark, "test"), end=0)
    assert token_files.read_token_files(files).collect() == []


def walked(a: list[int], b: list[int], a_bytes: list[bytes], b_bytes: list[bytes]) -> tuple[list, list]:
    """Overlaps and groups of two token lists over the same bytes, one by one."""
    links, groups, i, j = [], [[[], []]], 0, 0
    end_a, end_b = len(a_bytes[a[0]]), len(b_bytes[b[0]])
    groups = [[[a[0]], [b[0]]]]
    while True:
        links.append((a[i], b[j]))
        ahead, behind = end_a >= end_b, end_b >= end_a
        if ahead and behind:
            if i + 1 == len(a):
                return links, groups
            groups.append([[], []])
        if behind:
            i += 1
            end_a += len(a_bytes[a[i]])
            groups[-1][0].append(a[i])
        if ahead:
            j += 1
            end_b += len(b_bytes[b[j]])
            groups[-1][1].append(b[j])


def test_alignment(docs, vocabularies, libraries, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 300)
    found = token_alignment.align_tokens(docs, *vocabularies).collect()
    a_bytes = byte_tokens.token_bytes(byte_tokens.read_spec(vocabularies[0]))
    with open(vocabularies[1], "rb") as file:
        b_bytes = token_alignment.piece_bytes(file.read())
    expected, counts = {}, Counter()
    for i, text in [*enumerate(TEXTS), (3, "one")]:
        a = libraries[False][0].encode(" " + text, add_special_tokens=False).ids if text else []
        b = libraries["pieces"].encode(text) if text else []
        whole = b" " + text.encode() if text else b""
        if not text or b"".join(map(a_bytes.__getitem__, a)) != whole or b"".join(map(b_bytes.__getitem__, b)) != whole:
            expected[i] = [], [], [], []
            continue
        expected[i] = a, b, *walked(a, b, a_bytes, b_bytes)
        counts.update(expected[i][2])
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert len(found) == len(TEXTS) + 1
    assert [i for i, x in expected.items() if not x[0]] == [0, 1, 10]
    for row in found:
        a, b, links, groups = expected[row["doc_id"]]
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert row.asDict() == {
            "doc_id": row["doc_id"], "n_a": len(a), "n_b": len(b), "n_groups": len(groups), "n_links": len(links),
            "groups_sha256": hashlib.sha256(text.encode()).hexdigest() if text else "",
            "n_best": sum(counts[x] == most[x[1]] for x in links), "count_sum": sum(counts[x] for x in links)}


def test_alignment_of_nothing(docs, vocabularies):
    assert token_alignment.align_tokens(docs.limit(0), *vocabularies).collect() == []


def plain_clusters(rows: list[tuple], k: int, rounds: int, width: int) -> tuple[list[tuple], list[list[int]]]:
    kept = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and np.isfinite(x) for x in v)]
    kept = [(i, np.array(v)) for i, v in kept]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1].tolist()))
    centers = [v for _, v in first[:k]]
    for last in [False] * rounds + [True]:
        near = [min((int(((v - c) ** 2).sum()), j) for j, c in enumerate(centers)) for _, v in kept]
        for j in range(0 if last else len(centers)):
            own = [v for (_, v), (_, to) in zip(kept, near) if to == j]
            if own:
                centers[j] = sum(own) // len(own)
    return sorted((i, j, d) for (i, _), (d, j) in zip(kept, near)), [c.tolist() for c in centers]


@pytest.mark.parametrize("spread", [0.2, 40.0])
def test_clusters(spark, monkeypatch, spread):
    monkeypatch.setattr(centroids, "BLOCK_VECTORS", 60)
    pick = np.random.default_rng(3)
    middles = pick.normal(0, spread, (5, 4))
    rows = [(i, (middles[i % 5] + pick.normal(0, 0.5, 4)).tolist()) for i in range(400)]
    rows += [(i, [0.5, -0.25, 0.0, 1.0]) for i in range(400, 500)]  # ties
    rows += [(7, rows[7][1]), (500, None), (501, [1.0]), (502, [1.0, None, 1.0, 1.0]), (503, [float("nan")] * 4),
             (504, [float("-inf")] * 4), (505, [])]
    table = spark.createDataFrame([(*r, 1, [2]) for r in rows], "vec_id long, embedding array<double>, cluster int, vector array<int>")
    found, centers = centroids.cluster_vectors(table.repartition(3), 6, 4, 4, 64)
    expected, middles = plain_clusters(rows, 6, 4, 4)
    assert sorted(map(tuple, found.collect())) == expected
    assert centers.tolist() == middles


def test_few_vectors_are_compared_again():
    pick = np.random.default_rng(4)
    vectors = np.round(np.repeat(pick.normal(0, 900, (8, 6)), 500, axis=0) + pick.normal(0, 30, (4000, 6))).astype(np.int64)
    centers = vectors[::500] + 5
    block = centroids.Block(vectors, 8)
    assert block.assign(centers, np.zeros(8)) == 4000
    assert block.assign(centers - 4, centroids.shrinkage(centers, centers - 4)) < 100
    assert (block.clusters == centroids.squared_distances(vectors, centers - 4).argmin(axis=1)).all()


def test_clusters_of_few_or_large_vectors(spark):
    def cluster(rows):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        return sorted(map(tuple, centroids.cluster_vectors(table, 3, 2, 2, 64)[0].collect()))
    assert cluster([]) == []
    assert cluster([(1, [0.5, 0.5])]) == [(1, 0, 0)]
    far = cluster([(1, [1e300, 0.0]), (2, [-1e300, 0.0])])
    assert [r[2] for r in far] == [0, 0]
