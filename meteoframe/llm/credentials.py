"""Secrets in texts, with multipart credentials linked by where they stand.

Some forms are reported wherever they occur: a value assigned to a secret's
name, a cloud access key id, and a long hexadecimal run.  Weak candidates (a
login name, a bare random-looking key, an endpoint address) mean little
alone.  They are reported when the part that completes them, a secret for a
login or an endpoint and one of those for a bare key, overlaps their scope,
the stretch of text up to ``SCOPE`` characters around them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from meteoframe.llm.batches import add_columns

#: Characters around a candidate in which its other parts may stand.
SCOPE = 200

#: Forms reported wherever they occur, in this order where spans start together.
STRONG = ("assign", "access", "hex")
#: Forms reported only beside a complementary part.
WEAK = ("login", "key", "endpoint")

PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
    "login": re.compile(r"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""", re.ASCII | re.IGNORECASE),
    "key": re.compile(r"(?<![A-Za-z0-9+/=])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/=])"),
    "endpoint": re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""", re.ASCII | re.IGNORECASE),
}

#: What every text with a span to report holds; all other texts are passed over quickly.
HINT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{14}|[0-9a-f]{16}|[A-Za-z0-9+/]{32}"""

#: Shortest assigned value that counts.
ASSIGNED = 12

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))


def near(parts: list[tuple[int, int]], scope: int = SCOPE):
    """A test of whether any of ``parts`` overlaps the scope around a span."""
    starts, ends = sorted(s for s, _ in parts), sorted(e for _, e in parts)
    return lambda start, end: bisect_right(starts, end + scope) > bisect_left(ends, start - scope)


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of a text in characters, by start and then kind."""
    found = {k: [m.span() for m in p.finditer(text) if k != "assign" or len(m[2]) >= ASSIGNED] for k, p in PATTERNS.items()}
    secret = near(found["assign"] + found["key"] + [(s, e) for s, e in found["hex"] if not text[s:e].isdigit()])
    owner = near(found["access"] + found["login"] + found["endpoint"])
    held = found["assign"] + found["hex"]
    inside = {k: near(held, 0) for k in WEAK}
    spans = [(k, s, e) for k in STRONG for s, e in found[k]]
    spans += [(k, s, e) for k in ("login", "endpoint") for s, e in found[k] if secret(s, e)]
    spans += [("key", s, e) for s, e in found["key"] if owner(s, e) and not inside["key"](s + 1, e - 1)]
    order = {k: i for i, k in enumerate(STRONG + WEAK)}
    return sorted(spans, key=lambda x: (x[1], order[x[0]], x[2]))


def blanked(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """The text with every reported stretch replaced by ``mark``."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan(docs: DataFrame, text: str = "text", redact: str | None = None) -> DataFrame:
    """Add ``spans``, the secrets of each whole text as (kind, start, end).

    With ``redact``, that mark also takes the place of each of them in
    ``text``.  Null and empty texts have no spans and stay as they are.
    """
    fields = [StructField("spans", SPANS)] + ([StructField(text, StringType())] if redact is not None else [])

    def compute(texts: pa.Array) -> list:
        hints = pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_pylist()
        spans = [find_spans(x.as_py()) if hint else [] for x, hint in zip(texts, hints)]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        made = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in spans], kind)]
        if redact is not None:
            made.append(pa.array([blanked(x.as_py(), s, redact) if s else x.as_py() for x, s in zip(texts, spans)], pa.string()))
        return made

    return add_columns(docs, text, StructType(fields), compute)
