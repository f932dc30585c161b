"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

Patterns with exact checks find e-mail addresses, IP addresses, payment cards
and international phone numbers.  In the text between those, the random field
scores whole candidate spans (their shape, length, checksum and surroundings)
and a dynamic program over spans of bounded length chooses borders and kinds
together: phone numbers without a country code, spelled-out e-mail addresses
and secrets such as access tokens.

The field is trained on lines generated from templates, so its training set is
fixed, labelled without error, and the same for every corpus.
"""

from __future__ import annotations

import random
import re
import string
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text_batches import with_columns
from kestrel.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone", "secret")
Span = tuple[str, int, int]

_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile("[0-9@]")

# --- fixed patterns ---


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """The checksum of payment cards: from the right, every second digit doubled."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then kind."""
    found = [("email", *s) for s in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = digits_of(m[0]) if m.end() - m.start() < 40 else ""
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=_in_order)


def _in_order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


# --- semi-Markov conditional random field ---

#: Kinds that the field assigns.  Cards and IP addresses have exact checks and need no guess.
FIELD_KINDS = ("email", "phone", "secret")
#: Longest span in tokens (runs of letters and digits, or single symbols).
MAX_SPAN_TOKENS = 14
#: A span of blanks and digits with more digits than this is a row of numbers, no phone number.
MAX_SPACED_DIGITS = 15
#: A word this long may be a key even with a single digit.
MIN_KEY_CHARS = 16
#: Spans scored in one go.
SCORED_TOGETHER = 2_000
TRAINING_LINES = 1_500
FEATURES = 1 << 14

_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
#: Neighbouring chunks with digits or an at sign, after up to two words of context.
_REGION = re.compile(r"(?<!\S)(?:[^\s0-9@]{1,40} ){0,2}+[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+")
_SPELLED_AT = re.compile(r"(?<!\S)\S{1,64} ?[(\[]at[)\]] ?\S{1,64}(?: ?[(\[]dot[)\]] ?\S{1,64})*")
_RUNS = (re.compile(r"[^\W\d_]+"), re.compile(r"[0-9]"))


def _feature(name: str) -> int:
    # Same number in every process, unlike hash().
    value = 0
    for c in name.encode():
        value = (value * 131 + c) % 1_000_003
    return value % FEATURES


_feature = lru_cache(maxsize=100_000)(_feature)


def token_places(text: str) -> tuple[array, array]:
    """Where each token of a text starts and ends."""
    starts, ends = array("q"), array("q")
    for m in _TOKEN.finditer(text):
        starts.append(m.start())
        ends.append(m.end())
    return starts, ends


def candidate_spans(text: str, starts: array, ends: array) -> Iterator[tuple[int, int, list[int]]]:
    """(first token, end token, features) of every span that may be personal data, by first token."""
    for i, start in enumerate(starts):
        if not (text[start].isalnum() or text[start] in "(") or start and text[start - 1] in "+@.-_":
            continue
        before = [text[s:e].lower() for s, e in zip(starts[max(0, i - 3) : i], ends[max(0, i - 3) : i])]
        words = [w for w in before if w.isalpha()]
        for j in range(i, min(len(starts), i + MAX_SPAN_TOKENS)):
            end = ends[j]
            span = text[start:end]
            if end - start > 200 or "\n" in span:
                break
            last = text[end - 1]
            if not (last.isalnum() or last in ")]") or end < len(text) and (text[end].isalnum() or text[end] in "@_"):
                continue
            n_digits = len(digits_of(span))
            spelled = "(at)" in span or "[at]" in span
            if not spelled and n_digits > MAX_SPACED_DIGITS and " " in span and not _RUNS[0].search(span):
                break
            if not spelled and n_digits < 2 and not (n_digits and end - start >= MIN_KEY_CHARS and span.isalnum()):
                continue
            shape = _RUNS[1].sub("9", _RUNS[0].sub("a", span))
            mixed = "mixed" if span.isalnum() and 0 < n_digits < len(span) else "plain"
            names = (
                f"shape {shape[:40]}", f"digits {min(n_digits, 20)}", f"size {mixed} {min((end - start) // 4, 10)}",
                f"before {words[-1] if words else ''} {mixed} {end - start > 15}", f"at {spelled} {'dot' in span or '.' in span}",
                f"marks {''.join(sorted({c for c in span if not c.isalnum()}))}", f"next {text[end : end + 1].strip()}",
                f"sign {before[-1] if before and not before[-1].isalnum() else ''} {mixed}",
            )
            yield i, j + 1, [_feature(n) for n in names]


class SpanField:
    """Weights per feature and kind; a token outside all spans scores zero."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURES, len(FIELD_KINDS)))

    def scores(self, spans: list[tuple[int, int, list[int]]]) -> np.ndarray:
        return self.weights[np.array([f for _, _, f in spans])].sum(axis=1)

    def marginals(self, n: int, spans: list[tuple[int, int, list[int]]]) -> np.ndarray:
        """Probability of each (span, kind) under all ways to cut ``n`` tokens into spans and single tokens."""
        scores = self.scores(spans)
        total = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = behind[n] = 0.0
        ending: list[list[int]] = [[] for _ in range(n + 1)]
        starting: list[list[int]] = [[] for _ in range(n + 1)]
        for k, (i, j, _) in enumerate(spans):
            ending[j].append(k)
            starting[i].append(k)
        for j in range(1, n + 1):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[spans[k][0]] + total[k] for k in ending[j])])
        for i in range(n - 1, -1, -1):
            behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[spans[k][1]] + total[k] for k in starting[i])])
        around = np.array([ahead[i] + behind[j] for i, j, _ in spans]) - ahead[n]
        return np.exp(scores + around[:, None])

    def fit(self, lines: list[tuple[str, list[Span]]], rounds: int = 6, rate: float = 0.5, decay: float = 1e-3) -> SpanField:
        """Maximise the likelihood of the labelled spans by adaptive gradient steps, one line at a time."""
        squares = np.full_like(self.weights, 1e-6)
        prepared = []
        for text, labels in lines:
            starts, ends = token_places(text)
            spans = list(candidate_spans(text, starts, ends))
            if spans:
                gold = np.zeros((len(spans), len(FIELD_KINDS)))
                place = {(starts[i], ends[j - 1]): k for k, (i, j, _) in enumerate(spans)}
                for kind, start, end in labels:
                    gold[place[start, end], FIELD_KINDS.index(kind)] = 1
                prepared.append((len(starts), spans, gold))
        for _ in range(rounds):
            for n, spans, gold in prepared:
                step = gold - self.marginals(n, spans)
                features = np.array([f for _, _, f in spans])
                rows, at = np.unique(features, return_inverse=True)
                gradient = np.zeros((len(rows), len(FIELD_KINDS)))
                np.add.at(gradient, at.reshape(features.shape), step[:, None, :])
                gradient -= decay * self.weights[rows]
                squares[rows] += gradient**2
                self.weights[rows] += rate * gradient / np.sqrt(squares[rows])
        return self

    def best_spans(self, text: str) -> list[Span]:
        """The most probable cut of a region, as the spans in it.

        Spans are scored in small lots and only the best way to each token is
        kept, so a region of any length needs a few numbers per token.
        """
        starts, ends = token_places(text)
        n = len(starts)
        # Best score of the tokens before each place; the span that ends there (its first token, or -1) and its kind.
        best, first, kind = array("d", [0.0]) * (n + 1), array("q", [-1]) * (n + 1), bytearray(n + 1)
        reached = 0
        candidates = candidate_spans(text, starts, ends)
        while lot := list(islice(candidates, SCORED_TOGETHER)):
            scores = self.scores(lot)
            for (i, j, _), value, k in zip(lot, scores.max(axis=1).tolist(), scores.argmax(axis=1).tolist()):
                if value <= 0:
                    continue
                while reached < i:
                    reached += 1
                    if best[reached - 1] > best[reached]:
                        best[reached], first[reached] = best[reached - 1], -1
                if best[i] + value >= best[j]:
                    best[j], first[j], kind[j] = best[i] + value, i, k
        while reached < n:
            reached += 1
            if best[reached - 1] > best[reached]:
                best[reached], first[reached] = best[reached - 1], -1
        out, j = [], n
        while j:
            if first[j] >= 0:
                out.append((FIELD_KINDS[kind[j]], starts[first[j]], ends[j - 1]))
            j = first[j] if first[j] >= 0 else j - 1
        return out[::-1]


def template_lines(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Made-up labelled lines: personal data in many notations, and numbers that are none."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("etaonrishdlucmfg", k=rng.randint(2, 9)))
    digits = lambda n: "".join(rng.choices(string.digits, k=n))
    code = lambda: "".join(rng.choices(rng.choice(["0123456789abcdef", "0123456789ABCDEF", string.ascii_letters + string.digits]), k=rng.choice([20, 32, 40, 64]))) + digits(2)
    at, dot = lambda: rng.choice(["(at)", "[at]", " (at) ", " [at] "]), lambda: rng.choice([".", "[dot]", " [dot] ", " (dot) "])
    private = [
        ("phone", lambda: ("", f"({digits(3)}) {digits(3)}-{digits(4)}")),
        ("phone", lambda: ("", f"{digits(3)}-{digits(3)}-{digits(4)}")),
        ("phone", lambda: (rng.choice(["phone ", "call ", "tel. ", "mobile: "]), f"0{digits(3)} {digits(3)} {digits(4)}")),
        ("email", lambda: ("", f"{word()}{at()}{word()}{dot()}{rng.choice(['com', 'org', 'net'])}")),
        ("secret", lambda: (rng.choice(['token = "', 'secret: ', 'api_key="', "password = ", 'TOKEN = "', "key = '"]), code())),
        ("phone", lambda: (rng.choice(["fax ", "Fax: ", "telephone ", "cell ", "tel. "]), f"0{digits(2)} {digits(4)} {digits(4)}")),
        ("secret", lambda: ("", f"AKIA{''.join(rng.choices(string.ascii_uppercase + '234567', k=15))}{digits(1)}")),
        ("secret", lambda: ("", f"gh{rng.choice('pous')}_{''.join(rng.choices(string.ascii_letters + string.digits, k=34))}{digits(2)}")),
        ("secret", lambda: ("", f"{''.join(rng.choices(string.ascii_uppercase, k=2))}{digits(2)} {' '.join(digits(4) for _ in range(4))} {digits(2)}")),
        ("secret", lambda: (rng.choice(["SSN ", "SSN: ", "social security number "]), f"{digits(3)}-{digits(2)}-{digits(4)}")),
    ]
    harmless = [
        lambda: f"20{digits(2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}", lambda: f"{digits(2)}:{digits(2)}", lambda: digits(rng.randint(1, 19)),
        lambda: f"{digits(1)}.{digits(1)}.", lambda: f"{digits(3)},{digits(3)}", lambda: f"commit {code()}", lambda: f"{word()}{digits(2)}",
        lambda: f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}", lambda: f"{digits(3)}.{digits(3)}.{digits(3)}.{digits(3)}",
        lambda: f"{digits(4)} {digits(4)} {digits(4)} {digits(4)}", lambda: f"{digits(2)}-{digits(2)}", lambda: f"| {digits(3)} | {digits(4)} |",
        lambda: f"pages {digits(3)}-{digits(3)}", lambda: f"${digits(2)}.{digits(2)}", lambda: f"{digits(3)} {digits(3)} {digits(3)}",
        lambda: f"id {code()}", lambda: code(),
    ]
    lines = []
    for _ in range(count):
        text, labels = " ".join(word() for _ in range(rng.randint(0, 3))), []
        text += " " if text else ""
        if rng.random() < 0.5:
            kind, make = rng.choice(private)
            lead, span = make()
            labels.append((kind, len(text + lead), len(text + lead + span)))
            text += lead + span
        else:
            text += rng.choice(harmless)()
        lines.append((text + rng.choice(["", '"', ".", ",", "!!", " "]) + " " + word(), labels))
    return lines


@lru_cache(maxsize=1)
def trained_field(lines: int = TRAINING_LINES) -> SpanField:
    return SpanField().fit(template_lines(lines, seed=1))


def _gaps(start: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Parts of a region outside the (sorted) taken ranges."""
    for s, e in taken[max(0, bisect_left(taken, (start, 0)) - 1) :]:
        if s >= end:
            break
        if start < s:
            yield start, s
        start = max(start, e)
    if start < end:
        yield start, end


def find_spans(text: str | None, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed patterns, and those together with the spans that the field finds between them."""
    if not text:
        return [], []
    regions = list(_SPELLED_AT.finditer(text)) if "at)" in text or "at]" in text else []
    base = []
    if _TRIGGER.search(text):
        base = pattern_spans(text)
        regions += _REGION.finditer(text)
    taken = sorted((s, e) for _, s, e in base)
    found = {
        (kind, start + s, start + e)
        for region in regions
        for start, end in _gaps(*region.span(), taken)
        for kind, s, e in field.best_spans(text[start:end])
    }
    added: list[Span] = []
    for span in sorted(found, key=_in_order):
        if not added or added[-1][2] <= span[1]:
            added.append(span)
    return base, sorted(base + added, key=_in_order)


# --- tables ---

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_SPANS = "array<struct<kind:string, start:int, end:int>>"


def redact(text: str, spans: list[Span]) -> str:
    """Replace every span by its kind in angle brackets; of overlapping spans the first one counts."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_personal_data(
    docs: DataFrame, text: str = "text", keep: list[str] | None = None, with_text: bool = True
) -> DataFrame:
    """Add ``pattern_spans``, ``spans`` (with those of the random field) and ``redacted_text``.

    Spans are in code points, by start and then kind.  Null and empty texts
    have none; a null text stays null.
    """
    weights = docs.sparkSession.sparkContext.broadcast(trained_field().weights)

    def find(texts: pa.Array) -> dict[str, object]:
        field = SpanField()
        field.weights = weights.value
        texts = texts.to_pylist()
        found = [find_spans(t, field) for t in texts]
        as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        out = {
            "pattern_spans": pa.array([as_rows(b) for b, _ in found], pa.list_(_SPAN)),
            "spans": pa.array([as_rows(a) for _, a in found], pa.list_(_SPAN)),
        }
        if with_text:
            out["redacted_text"] = pa.array([t and redact(t, a) for t, (_, a) in zip(texts, found)], pa.string())
        return out

    fields = f"pattern_spans {_SPANS}, spans {_SPANS}" + (", redacted_text string" if with_text else "")
    return with_columns(docs, find, fields, text, keep)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of pattern matches per kind, and all spans, for every text of ``documents``."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = find_personal_data(docs, keep=["doc_id"], with_text=False)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )
