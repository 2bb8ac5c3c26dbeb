"""Leaked credentials in texts, with a random forest against false alarms.

Any long run of key-like characters is a candidate, and so is any value, however
short, that is assigned to a name like "password" or stands in the login of a
URL. Most are checksums, ids, paths, plain words or placeholders. The forest tells them apart by length, character
transitions, dictionary coverage, likeness to a path and neighbouring words.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from bazaarlens.llm.trees import Tree, fit_forest, forest_score

LEAST_SCORE = 0.5
REPLACEMENT = "[credential removed]"
# Labelled findings the default forest is trained on.
TRAINING_FINDINGS = 1500

# A name with its assignment sign, as in API_KEY=... or token:...; "https:" before "//" is none.
_PART = r"\d{0,3}[A-Za-z]+\d{0,3}"
_NAMED = rf"[-_./]*{_PART}(?:[-_./]+(?:{_PART}|\d{{1,3}}))*[-_.]*[:=]+(?=[\w+/.~-])(?!//)"
# A private key in PEM form, also one written on a single line or cut off before its end.
_GAP = r"(?:[\s\"'>|#*,]|\\[nr])"
_PRIVATE_KEY = (
    rf"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----{_GAP}*+(?:[A-Z][A-Za-z-]+: [^\n\\]*{_GAP}++)*+"
    rf"(?:[A-Za-z0-9+/=]{{40,}}+{_GAP}*+)++(?:(?:[A-Za-z0-9+/=]++{_GAP}*+){{0,3}}-----END [A-Z0-9 ]*-----)?"
)
_CANDIDATE = re.compile(
    rf"(?P<block>{_PRIVATE_KEY})|(?<![\w+/=.~-])(?=[A-Za-z0-9+/=_.~@:-]{{16}})(?>(?:{_NAMED}){{0,8}})"
    r"(?P<run>(?=[\w+/=.~@:-]{0,60}\d|[\w-]*[a-z][A-Z])[A-Za-z0-9+/=_.~@:-]{16,})"
)
# The password in scheme://user:password@host.
_LOGIN = re.compile(r"://[^\s/:@]*:(?P<value>[^\s/@]+)@")
# A value after an assignment sign, up to its closing mark or the next space.
_ASSIGNED = re.compile(r"(?<=[\w\"'` ])(?:=>|:=|[=:])[ \t]{0,2}(?:(?P<mark>[\"'`])(?P<quoted>[^\"'`\s]+)(?P=mark)|(?P<bare>[^\s\"'`,;&<>(){}\[\]]+))")
# Keys with the public prefixes of large issuers.
_ISSUED = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[oprsu]_\w{36}|github_pat_\w{40}|glpat-[\w-]{20}|xox[abeprs]-[\w-]{10}|AIza[\w-]{35}|[rs]k_live_\w{16}")
_CONTEXT_CHARS = 40
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Words that stand before real keys, and before values that only look like keys.
KEY_WORDS = set("access api apikey auth authorization bearer client credential credentials key passphrase passwd password private pwd secret token".split())
# Names whose values are looked at whatever their length.
SECRET_NAMES = set("apikey credential credentials key passphrase passwd password pwd secret token".split())
HARMLESS_WORDS = set(
    "build certificate checksum commit digest email etag file hash host id image integrity md5 number order page path phone public revision see sha sha256 trace url uuid version visit".split()
)
# Parts of readable identifiers and placeholders.
DICTIONARY = tuple(
    """account action address application array base build cache change class client code config connection content
    context control count create current data database date default delete description device directory document
    dummy element error event example factory field file filter find format function global group handler header here
    image index info input instance internal item json list load local manager message method model module name network
    node number object option order output package page parameter parse password path placeholder policy process product
    profile project property provider public query read record remote replace report request resource response result
    sample schema script search secret select server service session setting source state status storage stream string
    style system table target template test text thread time title token transaction type update user utils value vector
    version view window write your""".split()
)
_DICTIONARY = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))

FEATURES = (
    "length",
    "transitions",
    "dictionary_share",
    "digit_share",
    "distinct_share",
    "path_marks",
    "key_word",
    "harmless_word",
    "assigned",
    "private_key_block",
    "url_login",
    "issued",
)
_CLASS = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode(), b"a" * 26 + b"A" * 26 + b"0" * 10
)


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans of a text's private key blocks, URL passwords, values of secret names and key-like runs, in order.

    A name and assignment sign before a value and punctuation after it do not
    belong to it. Where spans overlap, the kind named first counts.
    """
    blocks, runs = [], []
    for m in _CANDIDATE.finditer(text):
        start, found = m.start(m.lastgroup), m[m.lastgroup]
        end = start + len(found.rstrip(".:=") if m.lastgroup == "run" and not found.endswith("==") else found.rstrip())
        if end - start >= 16:
            (runs if m.lastgroup == "run" else blocks).append((start, end))
    others = [m.span("value") for m in _LOGIN.finditer(text)] + _assigned_values(text)
    if not others:
        return sorted(blocks + runs)
    spans: list[tuple[int, int]] = []
    for start, end in blocks + others + runs:
        at = bisect_left(spans, (start, end))
        if (at == 0 or spans[at - 1][1] <= start) and (at == len(spans) or end <= spans[at][0]):
            spans.insert(at, (start, end))
    return spans


def _assigned_values(text: str) -> list[tuple[int, int]]:
    spans = []
    for m in _ASSIGNED.finditer(text):
        name = _WORDS.findall(text[max(0, m.start() - 24) : m.start()].rstrip(" \"'`"))
        if name and name[-1].lower() in SECRET_NAMES:
            start, end = m.span("quoted" if m["mark"] else "bare")
            end = end if m["mark"] else start + len(m["bare"].rstrip(".:?"))
            if end > start:
                spans.append((start, end))
    return spans


def features(text: str, start: int, end: int) -> tuple[float, ...]:
    """The values of ``FEATURES`` for one candidate."""
    own, before = text[start:end], text[max(0, start - _CONTEXT_CHARS) : start]
    kinds = own.encode().translate(_CLASS)
    nearest = [w.lower() for w in _WORDS.findall(before)[-3:]]
    size = len(own)
    return (
        size,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
        sum(map(len, _DICTIONARY.findall(own.lower()))) / size,
        kinds.count(b"0") / size,
        len(set(own)) / min(size, 32),
        own.count("/") + own.count(".") + own.count("@") + own.count(":") + before.endswith(("/", "@", ".")),
        any(w in KEY_WORDS for w in nearest),
        any(w in HARMLESS_WORDS for w in nearest),
        before.rstrip(" \"'`").endswith(("=", ":")) or nearest[-1:] == ["bearer"],
        own.startswith("-----BEGIN "),
        text.startswith("@", end) and "://" in before and before.endswith(":"),
        _ISSUED.match(own) is not None,
    )


def labelled_findings(rows: int = TRAINING_FINDINGS, seed: int = 0) -> Iterator[tuple[str, int, int, bool]]:
    """Invented findings with their labels: (text, start, end, is a credential).

    The spans are those that ``candidates`` finds in the texts.
    """
    r = random.Random(seed)
    hexes, keys = "0123456789abcdef", string.ascii_letters + string.digits

    def some(letters: str, *sizes: int) -> str:
        return "".join(r.choices(letters, k=r.choice(sizes)))

    def words(join: str, least: int = 2) -> str:
        return join.join(r.choices(DICTIONARY, k=r.randint(least, 5)))

    def block(kind: str) -> str:
        lines = [some(keys + "+/", 64) for _ in range(r.randint(1, 26))] + [some(keys, 8, 20, 36) + "=="]
        return "\n".join([f"-----BEGIN {kind}-----", *lines, f"-----END {kind}-----"])

    def password() -> str:
        """Letters with digits or signs among them, or a word with some behind it."""
        signs = "!#$%*+-?_^~"
        mixed = some(keys + string.digits + signs, 7, 8, 10, 12, 14) + some(string.digits + signs, 1)
        return r.choice([mixed, r.choice(DICTIONARY).title() + some(string.digits, 2, 4) + some(signs, 1), some(string.ascii_lowercase, 5, 7) + some(string.digits, 1, 3)])

    def issued() -> str:
        capitals = string.ascii_uppercase + string.digits
        return r.choice(["AKIA" + some(capitals, 16), "ghp_" + some(keys, 36), "xoxb-" + some(string.digits, 12) + "-" + some(keys, 24), "AIza" + some(keys, 35)])

    found = 0
    while found < rows:
        real = r.random() < 0.5
        if real:
            value = r.choice([some(hexes, 32, 40, 64), some(keys, 20, 32, 40, 48), some(keys + "+/", 40, 44, 64), "sk_live_" + some(keys, 24), some(hexes, 32, 40).upper()])
            name = r.choice(sorted(KEY_WORDS))
            lead = r.choice([f'{name} = "', f"{name}: ", f"{name}=", f"my {name} is ", f'"{name}": "', "bearer ", f"{words('_')}_{name} = '", f"{words('_')}_{name}=", f"{name}:", f"?{name}=", f"--{name}="])
            kind = r.random()
            if kind > 0.7:
                name = r.choice(sorted(SECRET_NAMES))
                value, lead = password(), r.choice([f"{name}: ", f"{name}=", f'{name} = "', f"{words('_')}_{name}=", f"the {name}: "])
            elif kind > 0.6:
                value, lead = issued(), r.choice(["", "use ", "we found ", "id ", lead])
            elif kind > 0.55:
                value, lead = password() + "@" + words("."), f"{r.choice(DICTIONARY)}://{r.choice(DICTIONARY)}:"
            elif kind < 0.1:
                value, lead = block(r.choice(["PRIVATE KEY", "RSA PRIVATE KEY", "EC PRIVATE KEY", "OPENSSH PRIVATE KEY"])), r.choice([lead, "", "\n"])
        else:
            value, lead = r.choice(
                [
                    (some(hexes, 32, 40, 64), r.choice(["commit ", "sha256: ", "checksum ", "md5 = ", "image digest ", "etag: ", "commit=", "sha256:", "?hash=", "md5:"])),
                    (some(hexes, 8) + "-" + some(hexes, 4) + "-" + some(hexes, 4) + "-" + some(hexes, 12), r.choice(["id: ", "uuid = ", "trace ", "order ", "id=", "trace:"])),
                    (block(r.choice(["PUBLIC KEY", "CERTIFICATE", "RSA PUBLIC KEY"])), r.choice(["", "\n"])),
                    (some(string.digits, 16, 18, 20), r.choice(["order ", "", "number: ", "the ", "phone "])),
                    (words("/", 3) + some(string.digits, 1, 2) + ".txt", r.choice(["path: ", "file ", "see /", "in "])),
                    (some(string.ascii_lowercase, 5, 9) + some(string.digits, 2) + "@mail." + words(".") + ".com", r.choice(["email ", "write to ", ""])),
                    (words("_", 3) + "_here1", r.choice(['api_key = "', "token: ", "password = "])),
                    ("".join(w.title() for w in r.choices(DICTIONARY, k=4)) + "2", r.choice(["class ", "= ", "new ", "key: "])),
                    (r.choice("xX0*") * r.choice([16, 32]) + "0", r.choice(["token = ", "password: "])),
                    (r.choice([r.choice(DICTIONARY), some(string.ascii_lowercase, 1, 3, 5, 8, 11), some(string.digits, 1, 2, 4), words("-"), "*" * 8, some(string.ascii_lowercase, 4, 7).title()]), f'{r.choice(sorted(SECRET_NAMES))}{r.choice([": ", " = ", "="])}'),
                    (some(hexes, 32, 40), r.choice(["the text then has ", "and ", "version ", "see revision "])),
                ]
            )
        text = f'{words(" ")} {lead.upper() if r.random() < 0.15 else lead}{value}" {words(" ")}'
        # Of a harmless block, a few lines are enough.
        spans = candidates(text)[: 1 if real else 3]
        found += len(spans)
        yield from ((text, *span, real) for span in spans)


@lru_cache
def credential_forest(rows: int = TRAINING_FINDINGS, seed: int = 0) -> tuple[Tree, ...]:
    """The default forest, trained on ``labelled_findings``."""
    return forest_of(labelled_findings(rows, seed))


def forest_of(findings: Iterator[tuple[str, int, int, bool]]) -> tuple[Tree, ...]:
    """A forest trained on reviewed findings: (text, start, end, is a credential)."""
    table = [(*features(text, start, end), label) for text, start, end, label in findings]
    data = np.array(table, float)
    return tuple(fit_forest(data[:, :-1], data[:, -1]))


def _scored(text: Column, forest: tuple[Tree, ...]) -> Column:
    """Array of (start, length, score) of each text's candidates."""
    kind = StructType([StructField("start", IntegerType()), StructField("length", IntegerType()), StructField("score", DoubleType())])

    @F.pandas_udf(ArrayType(kind))
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            spans = [candidates(t) if t else [] for t in texts]
            x = np.array([features(t, *s) for t, own in zip(texts, spans) for s in own], float).reshape(-1, len(FEATURES))
            scores = iter(forest_score(list(forest), x).tolist())
            yield pd.Series([[{"start": a, "length": b - a, "score": next(scores)} for a, b in own] for own in spans], dtype=object)

    return score.asNondeterministic()(text)


def credential_findings(docs: DataFrame, forest: tuple[Tree, ...] | None = None, least_score: float = LEAST_SCORE) -> DataFrame:
    """One row per candidate in ``docs`` (doc_id, text): doc_id, start, length, score, is_credential.

    Positions count characters from 0. The value itself is not returned, so that
    a report leaks nothing. Null and empty texts have no candidates; repeated
    documents give repeated rows.
    """
    found = docs.select("doc_id", F.explode(_scored(F.col("text"), forest or credential_forest())).alias("f"))
    return found.select("doc_id", "f.*").withColumn("is_credential", F.col("score") >= least_score)


def without_credentials(docs: DataFrame, forest: tuple[Tree, ...] | None = None, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced; all rows, null texts and other text stay."""
    forest = forest or credential_forest()

    @F.pandas_udf("string")
    def cleaned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            spans = [candidates(t) if t else [] for t in texts]
            x = np.array([features(t, *s) for t, own in zip(texts, spans) for s in own], float).reshape(-1, len(FEATURES))
            scores = iter(forest_score(list(forest), x).tolist())
            out = []
            for text, own in zip(texts, spans):
                for start, end in reversed([s for s in own if next(scores) >= least_score]):
                    text = text[:start] + REPLACEMENT + text[end:]
                out.append(text)
            yield pd.Series(out, dtype=object)

    return docs.withColumn("text", cleaned.asNondeterministic()(F.col("text")))
