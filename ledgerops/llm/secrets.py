"""Secret scans: fixed patterns, and values in credential contexts judged by guess cost.

The patterns find assignments to names like ``password``, cloud access keys and
long hexadecimal runs. Beyond them, a value that follows a credential word
("login pass is ...") is a secret if it would be hard to guess: a dynamic
programme splits it into words, dates, repeats, keyboard walks and brute-force
characters so that the product of the guesses is least.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex", "guess")
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED, MIN_ACCESS = 6, 20

#: A credential word and ahead of it what may link it to its value, up to the value's start. The value may be a credential word of its own.
CONTEXT = re.compile(
    r"""\b(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_ -]?key|credentials?|private[_ -]?key|auth|bearer|login)(?=["']?"""
    r"""(?:\x20*(?:[:=]|=>|->)\x20*|\x20+is:?\x20+|\x20+)["'`]?()[^\s"'`<>,;]{8})""", re.IGNORECASE | re.ASCII)
_VALUE = re.compile(r"""[^\s"'`<>,;]+""", re.ASCII)

#: Every match of ASSIGNMENT or CONTEXT has one of these in lower case.
_CREDENTIAL_WORDS = ("pass", "pwd", "secret", "token", "api", "credential", "private", "auth", "bearer", "login")
#: A value with a digit or an inner capital is no prose.
_MIXED = re.compile(r"\d|[a-z][A-Z]")
#: Nor is one with a symbol that joins no words, unless it is an address.
_SYMBOL = re.compile(r"[#$%*+=@^_|~\\]")
#: Prose joins at most this many words of four or more letters without a space; passphrases join more.
_PROSE_WORDS = 3
#: Begin web addresses, which often follow "login".
_ADDRESS_WORDS = frozenset(("http", "https", "www"))

#: Values that take at least 10^this many guesses are secrets.
MIN_GUESSES_LOG10 = 10.0

#: Words often found in passwords, the most frequent first.
COMMON_WORDS = (
    "password pass love admin welcome monkey dragon master hello sunshine princess football baseball shadow michael "
    "jordan superman batman letmein login secret summer winter spring autumn flower freedom whatever trust ninja "
    "computer internet test user guest root default change cheese cookie banana orange purple silver golden tiger "
    "eagle angel happy lucky magic money power soccer hockey hunter killer ginger pepper coffee chocolate starwars "
    "january february march april june july august september october november december monday friday sunday "
    "database server system office company account example sample token value key").split()
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")

_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
_LONGEST_WORD = max(map(len, COMMON_WORDS))
_NEXT = {a + b for row in KEYBOARD_ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
#: Any pronounceable run of letters is guessed as one of this many dictionary words.
_DICTIONARY = math.log10(200_000)
_LETTERS = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+(?![^\W\d_A-Z])")
_VOWELS = set("aeiouyäöüáéíóúàèìòùâêîôûœ")


def _pronounceable(run: str) -> bool:
    """Whether a run of letters looks like a word: never more than four letters of a kind in a row."""
    kind, length = None, 0
    for c in run.lower():
        now = c in _VOWELS
        kind, length = now, (length + 1 if now == kind else 1)
        if length > 4:
            return False
    return len(run) >= 3 and any(c in _VOWELS for c in run.lower())


def _prose(value: str) -> bool:
    """Whether a value is a few dictionary words, as in "token well-known".

    Scripts other than Latin are taken for words: their vowels are not known
    here, and some write whole sentences without a space.
    """
    if _MIXED.search(value):
        return False
    runs, long = re.findall(r"[^\W\d_]+", value.lower()), 0
    address = bool(runs) and runs[0] in _ADDRESS_WORDS and "@" not in value
    if _SYMBOL.search(value) and not address:
        return False
    for run in runs:
        if run[0] > "\u024f":
            continue
        if not (run in _ADDRESS_WORDS or run in _RANKS or _pronounceable(run) or len(run) < 3 and any(c in _VOWELS for c in run)):
            return False
        long += len(run) > 3
    return address or bool(runs) and long <= _PROSE_WORDS


def _runs(low: str) -> Iterator[tuple[int, int]]:
    """Stretches of three or more characters that repeat one or walk over neighbouring keys or letters."""
    start, kind = 0, None
    for i in range(1, len(low) + 1):
        pair = low[i - 1 : i + 1]
        step = None if i == len(low) else "repeat" if pair[0] == pair[1] else "walk" if pair in _NEXT else None
        if step != kind:
            if kind and i - start >= 3:
                yield start, i
            start, kind = i - 1, step


def guess_cost(value: str) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes.

    Segments: a common word (its rank, twice that in mixed case), any word-like
    run of letters, a date, a repeated character, a walk over neighbouring
    keys or letters, or single characters by brute force. Linear in the length.
    """
    n, low = len(value), value.lower()
    jumps: dict[int, list[tuple[int, float]]] = {}
    for found in _LETTERS.finditer(value):
        if _pronounceable(found[0]):
            jumps.setdefault(found.start(), []).append((found.end(), _DICTIONARY))
    for found in _DATE.finditer(value):
        jumps.setdefault(found.start(), []).append((found.end(), math.log10(40_000)))
    for start, end in _runs(low):
        jumps.setdefault(start, []).append((end, math.log10(40 * (end - start))))
    cost = [0.0] + [math.inf] * n
    for i in range(n):
        here = cost[i]
        c = value[i]
        single = 1.0 if c.isdigit() else math.log10(26) if c.isalpha() else math.log10(33)
        cost[i + 1] = min(cost[i + 1], here + single)
        for end in range(i + 3, min(n, i + _LONGEST_WORD) + 1):
            if rank := _RANKS.get(low[i:end]):
                plain = value[i:end].islower()
                cost[end] = min(cost[end], here + math.log10(rank + 1) + (0 if plain else math.log10(2)))
        for end, price in jumps.get(i, ()):
            cost[end] = min(cost[end], here + price)
    return cost[n]


def find_secrets(text: str, min_guesses: float = MIN_GUESSES_LOG10) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start and then kind; code points, end exclusive."""
    low = text.lower()
    found = [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    found += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    if not any(word in low for word in _CREDENTIAL_WORDS):  # much faster than the patterns that begin with them
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]))) if found else found
    found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    more, at, end, judged = [], 0, 0, 0
    for m in CONTEXT.finditer(text):
        start = m.start(1)
        if start < judged:  # part of a value that was judged as a whole, as in auth:pwd=...
            continue
        if start >= end:
            end = _VALUE.match(text, start).end()
        while at < len(found) and found[at][2] <= start:
            at += 1
        covered = any(s[1] < end and start < s[2] for s in found[max(0, at - 2) : at + 3])
        if covered:
            continue
        value, judged = text[start:end].rstrip(".!?:)"), end
        if guess_cost(value) >= min_guesses and not _prose(value):
            more.append(("guess", start, start + len(value)))
    return sorted(found + more, key=lambda s: (s[1], KINDS.index(s[0]))) if more else found


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, min_guesses: float = MIN_GUESSES_LOG10) -> DataFrame:
    """Add what secrets each whole ``text`` holds.

    ``n_assign``, ``n_access``, ``n_hex`` and ``n_guess`` count by kind;
    ``spans`` lists all as kind:start:end, ``base_sha256`` is the SHA-256 of the
    list without the guess-cost ones. A NULL or empty text has none. Repeated
    rows are scanned each; columns of the same name are replaced. Needs no
    shuffle: texts are scanned where they are read.
    """
    added = {"n_assign": "long", "n_access": "long", "n_hex": "long", "n_guess": "long", "base_sha256": "string", "spans": "string"}
    columns = [c for c in docs.columns if c not in added]
    schema = T.StructType([docs.schema[c] for c in columns])
    for name, kind in added.items():
        schema = schema.add(name, kind)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = find_secrets(text, min_guesses) if text else []
                kinds = [kind for kind, _, _ in spans]
                base = _listed([s for s in spans if s[0] != "guess"])
                rows.append((*(kinds.count(k) for k in KINDS), hashlib.sha256(base.encode()).hexdigest(), _listed(spans)))
            yield batch.assign(**dict(zip(added, zip(*rows)))) if rows else batch.reindex(columns=schema.names)

    return docs.select(*columns).mapInPandas(scan, schema)


def redact_secrets(docs: DataFrame, min_guesses: float = MIN_GUESSES_LOG10) -> DataFrame:
    """``docs`` with every secret of ``text`` replaced by [KIND]; all other columns stay as they are."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        def clean(text):
            if not text:
                return text
            parts, at = [], 0
            for kind, start, end in find_secrets(text, min_guesses):
                if start >= at:
                    parts += [text[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            return "".join([*parts, text[at:]]) if parts else text
        return texts.map(clean)

    return docs.withColumn("text", redacted("text"))
