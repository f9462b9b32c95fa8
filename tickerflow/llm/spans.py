"""Labelled character spans: the column type and the one-line text form shared by the detectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Offsets count code points; `stop` is exclusive. `rule` marks spans that a fixed pattern fully determines.
SPANS = "array<struct<kind string, start int, stop int, rule boolean>>"


def spans_text(spans: Column) -> Column:
    """`kind:start:stop` of each span, comma-joined in the array's order; empty for no spans."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")


def rule_spans(spans: Column) -> Column:
    return F.filter(spans, lambda s: s.rule)


def count_rule_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.rule & (s.kind == kind))).cast("long")


def in_order(found: set[tuple[int, int, str, bool]], kinds: tuple[str, ...]) -> list[tuple[str, int, int, bool]]:
    """Spans sorted by start, then by the listed order of their kinds."""
    return [(kind, a, b, rule) for a, b, kind, rule in sorted(found, key=lambda s: (s[0], kinds.index(s[2]), s[1]))]
