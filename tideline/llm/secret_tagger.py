"""Find credentials in texts: fixed patterns, and a linear-chain conditional
random field that also finds what no pattern describes.

The field tags tokens as the begin of a secret, inside one, or outside. Only
tokens that could be part of a secret have a choice: 8 characters or more, with
a digit, mixed case or many different characters, or after a word like
"passphrase". All others are outside by definition, so each run of candidates
is a chain of its own, and decoding the chains one by one gives the best tags
of the whole text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.llm.sampling import hash_sample
from tideline.session import ship_package

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
NAMES = ("passw", "secret", "token", "key")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.\-]{8,}")
#: A digit, or a capital after a small letter.
MIXED = re.compile(r"[0-9]|[a-z][^A-Z]*[A-Z]")
#: What stands before a credential of any look.
NAMED = re.compile(r"(?ia)(?:pass|pwd|secret|token|key|credential|login|auth)[a-z]*(?:\s+is)?[^\w]{1,4}")
#: Bits a character from which a token of small letters looks random; few words
#: of a language reach it.
RANDOM_BITS = 3.4
BEFORE = re.compile(r"([^\W\d_]+)?([^\w]*)$")
OUT, BEGIN, INSIDE = 0, 1, 2
#: Letters in place of digits, for examples of secrets without any.
LETTERS = str.maketrans("0123456789", "gRkWmTxPzH")
#: Documents with candidates that the field is fitted on at most.
SAMPLE_ROWS = 2_000


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the secret itself) of what patterns find."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)])


@lru_cache(1 << 16)
def spread(token: str) -> float:
    """Entropy of a token's characters, in bits."""
    return -sum(n / len(token) * math.log2(n / len(token)) for n in Counter(token).values())


def chains(text: str) -> Iterator[list[tuple[int, int, list[str]]]]:
    """Runs of candidate tokens with only white space or marks between them:
    (start, end, features) of each token."""
    signs = sum(map(text.count, "{};=<>")) / max(1, len(text))
    page = "page:code" if signs > 0.01 else "page:prose"
    named = {m.end() for m in NAMED.finditer(text)}
    chain: list = []
    for m in CANDIDATE.finditer(text):
        token = m[0]
        start, end = m.span()
        if not (MIXED.search(token) or start in named or len(token) > 10 and spread(token) >= RANDOM_BITS):
            continue
        if chain and (start - chain[-1][1] > 4 or re.search(r"\w", text[chain[-1][1]:start])):
            yield chain
            chain = []
        word, marks = BEFORE.search(text[max(0, start - 24):start]).groups()
        digits, upper = len(re.findall("[0-9]", token)), len(re.findall("[A-Z]", token))
        lower = len(re.findall("[a-z]", token))
        changes = len(re.findall(r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]", token))
        chain.append((start, end, [
            "always", page, f"length:{min(len(token) // 4, 12)}", f"spread:{round(2 * spread(token))}",
            f"kinds:{digits > 0:d}{upper > 0:d}{lower > 0:d}{len(token) > digits + upper + lower:d}",
            f"digits:{round(4 * digits / len(token))}", f"changes:{min(changes, 6)}",
            f"word:{(word or '').lower()[-8:]}", f"marks:{marks.strip()[-2:]}", f"after:{text[end:end + 1].strip()}",
            f"dots:{min(token.count('.') + token.count('/'), 3)}", f"begins:{token[:4]}" if token[:4].isupper() else "begins:",
        ]))
    if chain:
        yield chain


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis)
    return top + np.log(np.exp(x - np.expand_dims(top, axis)).sum(axis=axis))


class SecretTagger:
    """Weights of a fitted field."""

    #: A secret's inside never follows a token outside.
    BARRED = np.array([[0, 0, -1e9], [0, 0, 0], [0, 0, 0]])

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}
        self.steps = np.zeros((3, 3))

    def emissions(self, chain: list) -> np.ndarray:
        nothing = np.zeros(3)
        out = np.array([sum((self.weights.get(f, nothing) for f in x[2]), nothing) for x in chain])
        out[0, INSIDE] -= 1e9
        return out

    def decode(self, chain: list) -> list[int]:
        """The best tags of a chain (Viterbi)."""
        emitted, steps = self.emissions(chain), self.steps + self.BARRED
        best, back = emitted[0], []
        for row in emitted[1:]:
            total = best[:, None] + steps
            back.append(total.argmax(axis=0))
            best = total.max(axis=0) + row
        tags = [int(best.argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def fit(self, examples: list[tuple[list, list[int]]], passes: int = 6, rate: float = 0.15) -> SecretTagger:
        """Raise the conditional likelihood of the tags by stochastic
        gradients with weight decay."""
        order = np.random.default_rng(10)
        for turn in range(passes):
            step = rate / (1 + turn / 3)
            for i in order.permutation(len(examples)):
                chain, tags = examples[i]
                emitted, steps = self.emissions(chain), self.steps + self.BARRED
                ahead, behind = [emitted[0]], [np.zeros(3)]
                for row in emitted[1:]:
                    ahead.append(_log_sum(ahead[-1][:, None] + steps, 0) + row)
                for row in emitted[:0:-1]:
                    behind.append(_log_sum(steps + row + behind[-1], 1))
                behind = behind[::-1]
                total = _log_sum(ahead[-1], 0)
                for k, (x, tag) in enumerate(zip(chain, tags)):
                    slope = -np.exp(ahead[k] + behind[k] - total)
                    slope[tag] += 1
                    for f in x[2]:
                        old = self.weights.get(f)
                        self.weights[f] = step * slope if old is None else old * (1 - 1e-4 * step) + step * slope
                    if k:
                        joint = np.exp(ahead[k - 1][:, None] + steps + emitted[k] + behind[k] - total)
                        self.steps -= step * joint
                        self.steps[tags[k - 1], tag] += step
        return self

    def spans(self, text: str) -> list[tuple[int, int, int, int]]:
        """Pattern spans, and tagged ones that touch none of them."""
        found = pattern_spans(text)
        known = [(s, e) for s, _, e, _ in found]
        for chain in chains(text):
            begin = None
            for (start, end, _), tag in [*zip(chain, self.decode(chain)), ((0, 0, None), OUT)]:
                if begin is not None and tag != INSIDE:
                    if not any(s < last and begin < e for s, e in known):
                        found.append((begin, 3, last, begin))
                    begin = None
                if tag == BEGIN:
                    begin = start
                last = end
        return sorted(found)


def weak_examples(text: str) -> list[tuple[list, list[int]]]:
    """Chains of a text, tagged by what the patterns find in it. Those with a
    secret come once more with letters for the secret's digits, since a secret
    need not have any."""
    known = pattern_spans(text)
    letters = text
    for _, _, end, begin in known:
        letters = letters[:begin] + letters[begin:end].translate(LETTERS) + letters[end:]
    out = []
    for version in dict.fromkeys([text, letters]):
        for chain in chains(version):
            tags, inside = [], None
            for start, end, _ in chain:
                hit = next((k for k, (_, _, e, s) in enumerate(known) if s < end and start < e), None)
                tags.append(OUT if hit is None else INSIDE if hit == inside else BEGIN)
                inside = hit
            if version is text or any(tags):
                out.append((chain, tags))
    return out


def fit_tagger(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, text: str = "text") -> SecretTagger:
    """Fit on at most ``sample_rows`` different texts with candidate tokens,
    chosen by a hash. What the patterns find in them is taken as the
    truth; the features see the token and its surroundings, so the field
    generalises to secrets under other names."""
    body = F.col(text).cast("string")
    held = docs.filter(body.rlike("[A-Za-z0-9+/_=-]{14,}") & body.rlike("[0-9]{2}"))
    rows = held.select(body.alias("text"), F.xxhash64(body).alias("order"))
    examples = [e for r in hash_sample(rows, "order", sample_rows).toLocalIterator() for e in weak_examples(r["text"])]
    return SecretTagger().fit(examples)


def scan(docs: DataFrame, tagger: SecretTagger, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``spans`` and ``clean_text``, which replace
    any of the same name.

    ``spans``: (kind, begin, end) in code points, by begin and kind;
    ``clean_text``: the text with each secret replaced by ``<secret>``. Null
    texts have no spans and stay null. Repeated rows are scanned once each.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(text).cast("string").alias("_text"),
                       *[F.col(f"`{c}`") for c in docs.columns if c not in ("spans", "clean_text")])
    span = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                spans, clean = [], []
                for text in part.column(0).to_pylist():
                    found = tagger.spans(text or "")
                    spans.append([{"kind": KINDS[k], "begin": s, "end": e} for s, k, e, _ in found])
                    for begin, end in reversed(_joined((b, e) for _, _, e, b in found)):
                        text = f"{text[:begin]}<secret>{text[end:]}"
                    clean.append(text)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array(spans, span), pa.array(clean, pa.string())],
                    names=[*part.schema.names[1:], "spans", "clean_text"])

    place = T.StructType().add("kind", "string").add("begin", "long").add("end", "long")
    schema = T.StructType(rows.schema.fields[1:]).add("spans", T.ArrayType(place)).add("clean_text", "string")
    return rows.mapInArrow(find, schema)


def _joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out
