"""Secrets in texts: fixed patterns, and literals assigned to names that tell of a secret.

Lines of source code and configuration are read as pairs of a name and a literal. A name that stands for
another name's literal takes that literal over, and each literal is scored by the most telling name that reaches it.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.batches import add_text_columns

#: Pattern, group that holds the secret, and its least length, by kind and in the order of kinds.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = [*PATTERNS, "literal"]

PAIR = re.compile(
    r"""(?<![\w.$-])["']?([A-Za-z_$][\w.$-]*)["']?\]?[ \t]*(?::=|=>|=|:)(?!=)[ \t]*"""
    r"""(?:"((?:[^"\\]|\\.)*)"|'((?:[^'\\]|\\.)*)'|([^\s"',;#(){}\[\]<>]+))""",
    re.ASCII,
)
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
#: How much a name tells, by its parts: 2 is enough for any literal of 6 characters, 1 for one that looks random.
TELLING = {
    2: {"password", "passwd", "pwd", "passphrase", "secret", "credential", "credentials", "apikey"},
    1: {"token", "auth", "key", "private", "signature", "salt", "pin", "session", "bearer"},
}
PLACEHOLDER = re.compile(r"(?i)x+|\*+|\.+|true|false|null|none|changeme|example|your.*|\$.*|%.*%|.*\bsecret_name\b.*")


def name_weight(name: str) -> int:
    parts = {p.lower() for p in NAME_PARTS.findall(name)}
    return next((w for w, words in TELLING.items() if parts & words), 0)


def looks_random(literal: str) -> bool:
    """Letters and digits mixed, with 3 bits a character or more."""
    n = len(literal)
    bits = -sum(k / n * math.log2(k / n) for k in Counter(literal).values())
    return bits >= 3 and bool(re.search(r"\d", literal)) and bool(re.search(r"[A-Za-z]", literal))


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a telling name, directly or through other names."""
    if "=" not in text and ":" not in text:
        return []
    pairs, assigned = [], set()
    start = 0
    for line in text.split("\n"):
        for m in PAIR.finditer(line) if "=" in line or ":" in line else ():
            assigned.add(m[1])
            if m[4] is None or line[m.end() : m.end() + 1] not in ("(", "["):  # the result of a call isn't in the text
                group = next(g for g in (2, 3, 4) if m[g] is not None)
                pairs.append((m[1], m[4], start + m.start(group), start + m.end(group)))
        start += len(line) + 1
    where: dict[str, list[tuple[int, int]]] = {}
    taken_from: dict[str, set[str]] = {}
    for name, bare, a, b in pairs:
        if bare in assigned:
            taken_from.setdefault(name, set()).add(bare)
        else:
            where.setdefault(name, []).append((a, b))
    weights = reaching_weights({*where, *taken_from}, taken_from)
    found = []
    for name, spans in where.items():
        weight = weights.get(name, 0)
        for a, b in spans if weight else ():
            literal = text[a:b]
            if b - a >= 6 and not PLACEHOLDER.fullmatch(literal) and (weight == 2 or " " not in literal and looks_random(literal)):
                found.append((a, b))
    return found


def reaching_weights(names: set[str], taken_from: dict[str, set[str]]) -> dict[str, int]:
    """The weight of the most telling name that each name's literal reaches, where there is one.

    Goes back from the telling names, the most telling first, so each name is passed once.
    """
    weights: dict[str, int] = {}
    own = {n: name_weight(n) for n in names}
    for weight in sorted(TELLING, reverse=True):
        to_do = [n for n, w in own.items() if w == weight]
        while to_do:
            name = to_do.pop()
            if name not in weights:
                weights[name] = weight
                to_do += taken_from.get(name, ())
    return weights


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end (exclusive) and kind of each secret, by start and then by kind."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        found += [(*m.span(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    base = [(a, b) for a, b, _ in found]
    found += [(a, b, "literal") for a, b in assigned_literals(text) if not any(x <= a and b <= y for x, y in base)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def written(spans) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def scan_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with n_assign, n_access, n_hex, base_spans and spans.

    Spans are written kind:start:end in code points, end exclusive, joined by commas;
    base_spans leaves out what only the reading of assignments found. A null or empty
    text has none. Input columns of these names are replaced.
    """

    def scan(texts):
        rows = []
        for spans in map(find_secrets, texts):
            base = [s for s in spans if s[2] in PATTERNS]
            n = Counter(s[2] for s in base)
            rows.append((*(n[k] for k in PATTERNS), written(base), written(spans)))
        return list(zip(*rows)) if rows else [[]] * 5

    columns = {f"n_{k}": "bigint" for k in PATTERNS} | {"base_spans": "string", "spans": "string"}
    return add_text_columns(docs, text_col, columns, lambda: scan)


def redact(text: str) -> str:
    """The text with each secret as the word REDACTED; of an assignment, only the value."""
    out, at = [], 0
    for a, b, kind in find_secrets(text):
        if kind == "assign":
            a = PATTERNS[kind][0].match(text, a).start(2)
        if b > at:
            out += [text[at : max(a, at)], "REDACTED" if a >= at else ""]
            at = b
    return "".join(out) + text[at:]


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with every secret in the text replaced by the word REDACTED; null texts stay null."""
    was_null = "__was_null"
    cleaned = add_text_columns(
        docs.withColumn(was_null, F.col(text_col).isNull()), text_col, {text_col: "string"}, lambda: lambda texts: [list(map(redact, texts))]
    )
    return cleaned.withColumn(text_col, F.when(~F.col(was_null), F.col(text_col))).select(*[f"`{c}`" for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scan_documents(docs).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )
