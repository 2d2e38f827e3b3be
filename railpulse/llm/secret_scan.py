"""Secrets in documents: known formats, and strings that pass a battery of randomness tests.

Known formats are assignments to credential names, cloud access keys and long
hexadecimal runs. The battery then looks at every other unbroken string of the
text that could be a key. It infers the string's encoding from its characters
and tests whether they look drawn at random from that alphabet: chi-squared
uniformity, the number of runs above and below the alphabet's middle, and the
serial correlation of neighbours. A string that passes is then held against a
model of ordinary text: how often words, names and numbers use each letter and
change between small letters, capitals, digits and signs. The ratio of its
likelihoods under text and under random drawing bounds the chance that text looks
as random, and it also counts how unlikely text is to stay inside a narrow alphabet.
The Benjamini-Hochberg step over a document's strings keeps the expected share of
false finds under a limit, however many strings a document holds.

A key often hangs together with text, as in ``NAME=key`` or a web address. Strings are
cut at an equals sign that isn't padding, and besides the whole, their parts between
slashes and between any signs are tested too. Of overlapping ones, the whole is kept
unless the rest of it is clearly text.

Each document is judged by itself, in Arrow batches, so the scan needs no
shuffle. Nulls and odd rows: a null text is empty and has no secrets.
"""

from __future__ import annotations

import bisect
import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT = re.compile(
    r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
    r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: What a candidate is cut into, each with its padding: values, parts of a path, and parts without signs.
PIECES = tuple(re.compile(rf"[A-Za-z0-9{signs}]+(?:=+(?![A-Za-z0-9+_=-]))?") for signs in ("+/_-", "+_-", ""))

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"

#: Encodings, narrowest alphabet first. A string has the first whose alphabet holds it.
ALPHABETS = {
    "hex": DIGITS + "abcdef",
    "HEX": DIGITS + "ABCDEF",
    "base32": UPPER + "234567",
    "base36": DIGITS + LOWER,
    "BASE36": DIGITS + UPPER,
    "base62": UPPER + LOWER + DIGITS,
    "base64": UPPER + LOWER + DIGITS + "+/",
    "base64url": UPPER + LOWER + DIGITS + "-_",
}

#: Letters a to z per thousand letters of text, as a mean of English, German, French and Spanish.
LETTER_SHARES = (83, 16, 32, 44, 150, 14, 19, 29, 72, 4, 6, 46, 27, 79, 59, 22, 6, 66, 70, 71, 38, 14, 11, 3, 8, 7)
#: What follows in the unbroken strings of text: chances of a small letter, a capital, a digit and a sign.
TEXT_STEPS = {
    "start": (0.5, 0.3, 0.15, 0.05),
    "small": (0.88, 0.03, 0.03, 0.06),
    "capital": (0.6, 0.3, 0.03, 0.07),
    "capitals": (0.06, 0.84, 0.03, 0.07),
    "digit": (0.05, 0.05, 0.8, 0.1),
    "sign": (0.5, 0.25, 0.2, 0.05),
}


def _normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _chi_squared_below(x: float, freedom: float) -> float:
    """P(X <= x) of a chi-squared variable, by the cube-root normal approximation."""
    return _normal_tail(-((x / freedom) ** (1 / 3) - (1 - 2 / 9 / freedom)) / math.sqrt(2 / 9 / freedom))


def _text_model() -> dict[str, dict[str, tuple[float, str]]]:
    """For every state of TEXT_STEPS and next character: the logarithm of its chance, and the state after it."""
    letters = [share / sum(LETTER_SHARES) for share in LETTER_SHARES]
    sorts = ((LOWER, letters, "small"), (UPPER, letters, "capital"), (DIGITS, [1 / 10] * 10, "digit"), ("+/-_", [1 / 4] * 4, "sign"))
    model = {}
    for state, steps in TEXT_STEPS.items():
        model[state] = {
            char: (math.log(step * share), "capitals" if after == "capital" and state in ("capital", "capitals") else after)
            for step, (chars, shares, after) in zip(steps, sorts, strict=True)
            for char, share in zip(chars, shares, strict=True)
        }
    return model


TEXT_MODEL = _text_model()


def _text_likelihood(body: str) -> float:
    """Logarithm of the chance that ordinary text holds this string among all of its length."""
    total, state = 0.0, "start"
    for char in body:
        chance, state = TEXT_MODEL[state][char]
        total += chance
    return total


def encoding_of(string: str) -> str | None:
    """The narrowest encoding of a string, without its padding; None for a mere number or word."""
    body = string.rstrip("=")
    held = set(body)
    if held <= set(DIGITS) or held <= set(LOWER) or held <= set(UPPER) or held <= set("+/_=-"):
        return None
    return next((name for name, letters in ALPHABETS.items() if held <= set(letters)), None)


def randomness(string: str) -> tuple[float, float, float, float]:
    """p-values of a string of known encoding: uniformity, runs, serial correlation, and text-likeness.

    The first three are small for strings that are not random. The last one, given as
    its logarithm, is small for strings too random to be ordinary text.
    """
    letters = ALPHABETS[encoding_of(string)]
    body = string.rstrip("=")
    n, size = len(body), len(letters)
    squares = sum(c * c for c in Counter(body).values())
    uniformity = squares * size / n - n
    values = [letters.index(c) for c in body]
    high = [v >= size / 2 for v in values]
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    runs_z = (runs - (n + 1) / 2) / math.sqrt((n - 1) / 4)
    mean = sum(values) / n
    spread = sum((v - mean) ** 2 for v in values) or 1
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:], strict=False)) / spread
    serial_z = (serial + 1 / n) * math.sqrt(n)
    return (
        1 - _chi_squared_below(uniformity, size - 1),
        2 * _normal_tail(abs(runs_z)),
        2 * _normal_tail(abs(serial_z)),
        # Text reaches a likelihood ratio of r with a chance of at most 1/r; any of the encodings may have been drawn from.
        min(0.0, _text_likelihood(body) + n * math.log(size) + math.log(len(ALPHABETS))),
    )


def _pieces(text: str) -> dict[tuple[int, int], int]:
    """(start, end) of every string that could be a key, with how finely it was cut out."""
    found = {}
    for match in CANDIDATE.finditer(text):
        for cut, pattern in enumerate(PIECES):
            for piece in pattern.finditer(text, *match.span()):
                if len(piece[0]) >= 20:
                    found.setdefault(piece.span(), cut)
    return found


def random_strings(text: str, false_discoveries: float = 0.01, battery_level: float = 0.001) -> list[tuple[int, int]]:
    """(start, end) of the text's strings that pass as random; they don't overlap."""
    tested = []
    for (start, end), cut in _pieces(text).items():
        if encoding_of(text[start:end]):
            *battery, as_text = randomness(text[start:end])
            tested.append((as_text if min(battery) >= battery_level else 0.0, start, end, cut))
    tested.sort()
    passed = [k for k, (p, *_) in enumerate(tested, 1) if p <= math.log(false_discoveries * k / len(tested))]
    # A part replaces the whole only if the rest would pass as text at the same level.
    best = sorted((p - cut * math.log(false_discoveries), start, end) for p, start, end, cut in tested[: max(passed, default=0)])
    taken: list[tuple[int, int]] = []
    for _, start, end in best:
        at = bisect.bisect(taken, (start, end))
        if (at == 0 or taken[at - 1][1] <= start) and (at == len(taken) or end <= taken[at][0]):
            taken.insert(at, (start, end))
    return taken


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the known formats, leftmost first and not overlapping within a kind."""
    found = [(*m.span(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    return found + [(*m.span(), "hex") for m in HEX_RUN.finditer(text)]


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """All (start, end, kind) of a text in code points, by start, then in the order of KINDS.

    A random string that overlaps a known format is not listed again.
    """
    order = lambda span: (span[0], KINDS.index(span[2]))
    known = sorted(known_secrets(text or ""), key=order)
    found, at, end = list(known), 0, 0
    for low, high in sorted(random_strings(text or "")):
        while at < len(known) and known[at][0] < high:  # end: how far the known ones that begin before reach
            end, at = max(end, known[at][1]), at + 1
        if end <= low:
            found.append((low, high, "random"))
    return sorted(found, key=order)


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with every secret replaced by a mark; of an assignment, only its value."""
    if text is None:
        return None
    parts, at = [], 0
    for start, end, kind in find_secrets(text):
        if kind == "assign":
            start = ASSIGNMENT.match(text, start).start(1)
        if end > at:
            parts += [text[at : max(start, at)], mark if start >= at else ""]
            at = end
    return "".join([*parts, text[at:]])


def _listed(spans: Iterable[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text in zip(batch["doc_id"], batch["text"], strict=True):
            spans = find_secrets(text)
            kinds = Counter(s[2] for s in spans)
            known = hashlib.sha256(_listed(s for s in spans if s[2] != "random").encode()).hexdigest()
            rows.append((key, *(kinds[k] for k in KINDS), known, _listed(spans)))
        yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])


def scan_documents(docs: DataFrame) -> DataFrame:
    """Counts by kind and all spans of every document of ``docs`` (doc_id, text)."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _scan,
        "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string",
    )


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by a mark; the other columns stay."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return docs.withColumn(text_col, redacted(F.col(text_col)))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document of the corpus."""
    return scan_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"))
