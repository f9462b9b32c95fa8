"""Personal data in text, found by a semi-Markov conditional random field over whole-span features.

Text around digits and at-signs is cut into short tokens. Every run of up to MAX_TOKENS tokens is a
candidate segment, and features of the whole span (digit count, checksum, address shape, grouping,
neighbours) score it for each kind. Dynamic programming then picks the best set of segments,
choosing boundaries and kinds together. Spans that a fixed pattern fully determines are clamped: the
field has to keep them, and decides on everything else, such as phone numbers in national form.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, batched

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickerflow.llm.spans import SPANS, in_order

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 24
CLAMP = 1e4
#: Candidates scored at a time, which bounds memory on long stretches.
BATCH = 4096

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|.", re.S)
TRIGGER = re.compile(r"[0-9@]")
#: Where a number or an address can start, with all that can belong to it.
NUMBER_AHEAD = re.compile(r"[+(]{0,2}[0-9][0-9\x20().-]{5,60}")
ADDRESS_AHEAD = re.compile(r"[^\s@]{1,64}@[^\s@]++")
#: Numbers keep to spaces and hyphens or to dots; a code before them may stand in brackets.
NUMBER = re.compile(r"(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{1,5}\)[\x20.-]?)?[0-9]+(?:(?:[\x20-][0-9]+)*|(?:\.[0-9]+)*)")
ADDRESS = re.compile(r"[0-9A-Za-z][^\s@]*@[^\s@]*[0-9A-Za-z]")
LEAST_DIGITS, MOST_DIGITS = 7, 19


NOT_DIGIT = re.compile("[^0-9]+")


def _digits(text: str) -> str:
    return NOT_DIGIT.sub("", text)


def luhn(digits: str) -> bool:
    """True if the card checksum holds."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _octets(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def certain_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans fixed by a pattern and a check, leftmost and not overlapping within each kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at - len(text[end:at]) + len(text[end:at].rstrip(LOCAL))
        match = HOST.match(text, at) if start < at else None
        if match:
            found.append((start, match.end(), "email"))
        end = match.end() if match else at + 1  # an at-sign is never part of the name before another
        at = text.find("@", end)
    found += [(*m.span(), "ip") for m in IP.finditer(text) if _octets(m[0])]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


#: What span_features measures, in order.
FEATURES = (
    "bias", "email shape", "at-sign", "four octets", "octet above 255", "12 to 19 digits", "checksum", "groups of four",
    "one run of digits", "9 to 15 digits", "plus first", "grouped 3-3-4", "area code in brackets", "letters", "few digits", "date shape",
    "decimal comma or several dots", "glued left", "glued right", "double separator", "space inside", "number just before", "number just after",
)


def span_features(text: str, start: int, stop: int) -> np.ndarray:
    """What the field knows of text[start:stop] as one entity."""
    span, digits = text[start:stop], _digits(text[start:stop])
    groups, n = re.findall("[0-9]+", span), len(digits)
    sizes = tuple(map(len, groups))
    letters = bool(re.search("[^\\W0-9_]", span))
    quad = bool(IP.fullmatch(span))
    before, after = text[start - 1 : start], text[stop : stop + 1]
    joined = re.compile(r"[\w@+%-]")
    return np.array([
        1, "@" in span[1:] and bool(re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+", span)), "@" in span, quad and _octets(span), quad and not _octets(span),
        12 <= n <= 19 and not letters, 12 <= n <= 19 and luhn(digits), len(sizes) > 2 and set(sizes[:-1]) == {4}, len(sizes) == 1, 9 <= n <= 15 and not letters,
        span[0] == "+", sizes[-3:] == (3, 3, 4), bool(re.match(r"(\+[0-9]+ ?)?\([0-9]{3}\)", span)), letters, n < 9, bool(re.fullmatch(r"[0-9]{1,4}([-./])[0-9]{1,2}\1[0-9]{1,4}", span)),
        "," in span or (span.count(".") > 1 and not quad), bool(joined.match(before)), bool(joined.match(after)) or bool(re.match(r"[.,:/-]\d", text[stop : stop + 2])),
        bool(re.search(r"[ .-]{2}", span)), " " in span, bool(re.search(r"[0-9][\s.-]$", text[max(0, start - 2) : start])), bool(re.match(r"[\s.-][0-9]", text[stop : stop + 2])),
    ], dtype=float)


def token_ends(text: str, start: int, stop: int) -> list[int]:
    return [start, *(m.end() for m in TOKEN.finditer(text, start, stop))]


def candidates(text: str, ends: list[int], clamped: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """Candidate segments as token ranges, the clamped spans among them."""
    missing = dict.fromkeys((bisect_left(ends, a), bisect_left(ends, b)) for a, b, _ in clamped)
    for i, a in enumerate(ends[:-1]):
        ahead, form = NUMBER_AHEAD.match(text, a), NUMBER
        if not ahead or sum(map(str.isdigit, ahead[0])) < LEAST_DIGITS:
            ahead, form = ADDRESS_AHEAD.match(text, a), ADDRESS
        if not ahead:
            continue
        for j in range(i + 1, min(i + MAX_TOKENS, len(ends) - 1) + 1):
            b = ends[j]
            n_digits = len(_digits(text[a:b])) if form is NUMBER else LEAST_DIGITS
            if b > ahead.end() or n_digits > MOST_DIGITS:
                break
            if b - a > 5 and n_digits >= LEAST_DIGITS and form.fullmatch(text, a, b):
                missing.pop((i, j), None)
                yield i, j
    yield from missing


def features_of(text: str, ends: list[int], ranges: list[tuple[int, int]]) -> np.ndarray:
    return np.array([span_features(text, ends[i], ends[j]) for i, j in ranges]).reshape(-1, len(FEATURES))


def best_segments(n_tokens: int, ranges: list[tuple[int, int]], scores: np.ndarray) -> list[tuple[int, int]]:
    """Index and kind of the segments in the best labelling; tokens outside a segment score 0."""
    ending: dict[int, list[int]] = {}
    for k, (_, j) in enumerate(ranges):
        ending.setdefault(j, []).append(k)
    kind = scores.argmax(1) if len(ranges) else []
    best, back = [0.0] * (n_tokens + 1), [-1] * (n_tokens + 1)
    for j in range(1, n_tokens + 1):
        best[j] = best[j - 1]
        for k in ending.get(j, ()):
            if (total := best[ranges[k][0]] + scores[k, kind[k]]) > best[j]:
                best[j], back[j] = total, k
    chosen, j = [], n_tokens
    while j > 0:
        if back[j] >= 0:
            chosen.append((back[j], int(kind[back[j]])))
        j = ranges[back[j]][0] if back[j] >= 0 else j - 1
    return chosen


def _expected(n_tokens: int, ranges: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Probability of each segment with each kind, by the forward and backward sums over all labellings."""
    ahead, behind = np.full(n_tokens + 1, -np.inf), np.full(n_tokens + 1, -np.inf)
    ahead[0] = behind[n_tokens] = 0
    total = np.logaddexp.reduce(scores, axis=1) if len(ranges) else np.zeros(0)
    for j in range(1, n_tokens + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + total[k] for k, (i, e) in enumerate(ranges) if e == j)])
    for i in range(n_tokens - 1, -1, -1):
        behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[e] + total[k] for k, (s, e) in enumerate(ranges) if s == i)])
    starts, stops = np.array(ranges).T if len(ranges) else (np.zeros(0, int), np.zeros(0, int))
    return np.exp(ahead[starts, None] + scores + behind[stops, None] - ahead[-1])


def made_up_examples(n: int, seed: int) -> Iterator[tuple[str, list[tuple[int, int, str]]]]:
    """Invented lines, each with one entity or one number that only looks like one."""
    draw = random.Random(seed)
    number = lambda k: "".join(draw.choice("0123456789") for _ in range(k))
    word = lambda: "".join(draw.choice("abdefhilmnorstu") for _ in range(draw.randint(2, 8)))

    def card() -> str:
        stem = draw.choice("3456") + number(14)
        whole = next(stem + str(d) for d in range(10) if luhn(stem + str(d)))
        return draw.choice(["", " ", "-"]).join(whole[i : i + 4] for i in range(0, 16, 4))

    def failing_card() -> str:
        stem = number(15)
        return next(stem + str(d) for d in range(10) if not luhn(stem + str(d)))

    area, line = lambda: str(draw.randint(201, 989)), lambda: f"{draw.randint(201, 989)}-{number(4)}"
    octet = lambda: str(draw.randint(0, 255))
    entities = {
        "email": [lambda: f"{word()}{draw.choice(['', '.', '_'])}{number(2)}@{word()}.{draw.choice(['com', 'org', 'co.uk', 'net'])}"],
        "ip": [lambda: ".".join(octet() for _ in range(4))],
        "card": [card],
        "phone": [lambda: f"+{draw.randint(1, 99)} ({area()}) {line()}", lambda: f"({area()}) {line()}", lambda: f"{area()}-{line()}", lambda: f"+{draw.randint(1, 99)} {number(3)} {number(3)} {number(4)}"],
    }
    others = [  # dates, times, prices, versions, codes, lists of numbers and the like
        lambda: f"{draw.randint(1900, 2030)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}", lambda: f"{number(2)}:{number(2)}:{number(2)}", lambda: f"{number(1)},{number(3)},{number(3)}.{number(2)}",
        lambda: f"{number(1)}.{number(2)}.{number(1)}", lambda: number(draw.randint(6, 24)), failing_card, lambda: f"@{word()}{number(3)}", lambda: f"{number(4)}{word()}{number(9)}", lambda: f"{number(4)} {number(4)} {number(2)}",
        lambda: f"{draw.randint(256, 999)}.{octet()}.{octet()}.{octet()}", lambda: f"{number(3)}-{number(3)}-{number(5)}", lambda: " ".join(number(draw.randint(2, 5)) for _ in range(4)), lambda: f"{number(3)}-{number(1)}-{number(4)}-{number(4)}-{number(1)}",
        *(lambda s=s, point=point: s.join(number(draw.randint(1, 5)) + point + (number(2) if point else "") for _ in range(draw.randint(4, 9))) for s in (" ", ",", ", ", "\n", "\t", "-") for point in ("", ".")),
    ]
    for _ in range(n):
        kind = draw.choice([*KINDS, "", "", ""])
        span = draw.choice(entities[kind] if kind else others)()
        before = draw.choice(["", f"{word()} ", f"{word()}: "])
        text = before + span + draw.choice(["", ".", ",", f" {word()}"])
        yield text, [(len(before), len(before) + len(span), kind)] if kind else []


@lru_cache(maxsize=1)
def trained_weights(n_examples: int = 500, seed: int = 7, rounds: int = 60, penalty: float = 1e-3) -> np.ndarray:
    """Feature weights for each kind, by maximum likelihood on the invented examples."""
    data = []
    for text, truth in made_up_examples(n_examples, seed):
        ends = token_ends(text, 0, len(text))
        ranges = list(candidates(text, ends, []))
        features = features_of(text, ends, ranges)
        gold = np.zeros((len(ranges), len(KINDS)))
        for a, b, kind in truth:
            if (span := (ends.index(a), ends.index(b))) in ranges:
                gold[ranges.index(span), KINDS.index(kind)] = 1
        if ranges:
            data.append((len(ends) - 1, ranges, features, gold))
    weights, square = np.zeros((len(FEATURES), len(KINDS))), np.full((len(FEATURES), len(KINDS)), 1e-8)
    order = random.Random(seed)
    for _ in range(rounds):
        for tokens, ranges, features, gold in order.sample(data, min(64, len(data))):
            step = features.T @ (gold - _expected(tokens, ranges, features @ weights)) - penalty * weights
            square += step**2
            weights += 0.5 * step / np.sqrt(square)
    return weights


def regions(text: str, clamped: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """Stretches worth labelling: words with digits or at-signs and the single spaces between them.

    No clamped span (given in order) crosses the end of a stretch, and stretches that touch are one.
    """
    stop, pending = -1, None
    spans = iter([(a, b) for a, b, _ in clamped])
    certain = next(spans, None)
    for m in re.finditer(r"[^\s0-9@]{0,64}[0-9@][^\s]{0,256}", text):
        a, b = m.span()
        while certain and certain[0] < b:
            a, b, certain = min(a, certain[0]), max(b, certain[1]), next(spans, None)
        if pending is not None and a <= stop + 1:
            stop = max(stop, b)
            continue
        if pending is not None:
            yield pending, stop
        pending, stop = max(a, stop), max(b, stop)
    if pending is not None:
        yield pending, stop


def detect(text: str, weights: np.ndarray) -> list[tuple[str, int, int, bool]]:
    """Personal data of one text as (kind, start, stop, rule)."""
    if not TRIGGER.search(text):
        return []
    certain = sorted(certain_spans(text))
    found = {(a, b, kind, True) for a, b, kind in certain}
    starts, reach = [a for a, _, _ in certain], [0, *accumulate((b for _, b, _ in certain), max)]
    for start, stop in regions(text, certain):
        inside = certain[bisect_left(starts, start) : bisect_left(starts, stop)]
        ends = token_ends(text, start, stop)
        clamped: dict[tuple[int, int], list[int]] = {}
        for a, b, kind in inside:
            clamped.setdefault((bisect_left(ends, a), bisect_left(ends, b)), []).append(KINDS.index(kind))
        ranges, kept = [], [np.zeros((0, len(KINDS)))]
        for batch in batched(candidates(text, ends, inside), BATCH):
            scores = features_of(text, ends, batch) @ weights
            for k, span in enumerate(batch):
                for kind in clamped.get(span, ()):
                    scores[k, kind] += CLAMP
            good = scores.max(1) > 0  # others can't improve a labelling
            ranges += [span for span, g in zip(batch, good) if g]
            kept.append(scores[good])
        for k, kind in best_segments(len(ends) - 1, ranges, np.concatenate(kept)):
            a, b = ends[ranges[k][0]], ends[ranges[k][1]]
            if reach[bisect_left(starts, b)] <= a:  # touches no certain span
                found.add((a, b, KINDS[kind], False))
    return in_order(found, KINDS)


def find_personal_data(text: Column) -> Column:
    """Array of personal-data spans in each whole text; null and empty texts give an empty array."""
    weights = trained_weights()

    @pandas_udf(SPANS)
    def personal(texts: pd.Series) -> pd.Series:
        return pd.Series([detect(t, weights) if t else [] for t in texts])

    return personal(text)


def mask_personal_data(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    start = F.aggregate(
        spans,
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda acc, s: F.struct(
            F.when(s.stop <= acc["at"], acc["done"])
            .when(s.start < acc["at"], acc["done"])
            .otherwise(F.concat(acc["done"], F.substring(text, acc["at"] + 1, s.start - acc["at"]), F.lit("<"), s.kind, F.lit(">")))
            .alias("done"),
            F.greatest(acc["at"], s.stop).alias("at"),
        ),
    )
    return F.when(F.size(spans) > 0, F.concat(start["done"], F.substring(text, start["at"] + 1, F.length(text)))).otherwise(text)
