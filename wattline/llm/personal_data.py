"""Personal data in texts: fixed patterns, and a conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers in
their usual form.  The random field reads the shapes of words and finds more,
such as phone numbers without a country code.  Only words with a digit or an
at sign can be part of its spans; every other word ends the chain, so texts
fall into short sequences that are decoded many at a time.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.random_field import RandomField, Sequence, fit_field
from wattline.llm.texts import bounded_sample, map_texts, rewrite_rows
from wattline.llm.words import TextSlice, count_between

KINDS = ("email", "ip", "card", "phone")
TAGS = ["O", *(f"{place}-{kind}" for kind in KINDS for place in "BI")]
MAX_TRAINING_DOCS = 4_000

Span = tuple[int, int, str]

# The part of an address from the at sign on; the name before it is found by
# looking back, which keeps long runs of name characters linear.
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]*\Z")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[A-Za-z0-9@._+()-]+")
TELLING = re.compile(r"[0-9@]")
TELLING_BYTES = np.isin(np.arange(256), np.frombuffer(b"0123456789@", np.uint8))

# Made-up examples of forms that the patterns leave out, and of numbers that
# are not personal.  Square brackets mark phone numbers.
EXAMPLES = """
call [(555) 010-7788] before noon
phone [555-010-4321] or write
tel [020 7946 0123] office hours
my number is [0151 496 0456] thanks
mobile [07700 900123] any time
fax [030 2345 6789] please
reach me at [555.010.9876] today
ring [(020) 7946 0999] now
version 3.12.4 came out on 2021-05-17
on 12.05.2019 at 10:30 we met 42 people
chapter 7 page 1204 line 33
the price rose from 1999 to 24500 in 2020
order 4711 has 12 items of 250 g
between 1914 and 1918 about 20 000 000 people
built 1998-2004 for 350 000 000
isbn 978-3-16-148410-0 in print
room 101 opens 2024-01-31 at 09.15
scores 3-1 and 2-2 after 90 minutes
measured 0.125 and 12.5 of 100.0
part 10-4455-2 costs 15.99
3.1.2.4.5 is a section and 2.1 is another
"""


def luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each kind; matches that fail their
    check are dropped.  Offsets are code points, the end exclusive."""
    spans: list[Span] = []
    end = 0
    for m in MAIL_HOST.finditer(text):
        at = start = m.start()
        while start > end:  # look back in steps, so long texts are not copied
            step = max(end, start - 64)
            found = MAIL_NAME.search(text[step:start])
            start = step + found.start()
            if start > step:
                break
        if start < at:
            end = m.end()
            spans.append((start, end, "email"))
    for m in IP.finditer(text):
        if all(int(part[-3:]) <= 255 and not part[:-3].strip("0") for part in m.group().split(".")):
            spans.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m.group())) <= 15:
            spans.append((*m.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def shape(word: str) -> str:
    """The form of a word: runs of letters and digits become one sign each."""
    return re.sub(r"[A-Za-z]+", "x", re.sub(r"[0-9]+", "9", word))[:40]


def telling_sequences(text: str) -> tuple[list[Sequence], list[list[tuple[int, int]]]]:
    """Runs of successive words with a digit or at sign: features and bounds."""
    sequences: list[Sequence] = []
    bounds: list[list[tuple[int, int]]] = []
    at = 0
    while found := TELLING.search(text, at):
        # The word around the find, then every word that follows closely.
        start = found.start()
        while start > at and WORD.match(text, start - 1, start):
            start -= 1
        names, places = [], []
        before = re.findall(r"[a-z]+", text[max(0, start - 24):start].lower())[-1:]
        while (m := WORD.match(text, start)) and TELLING.search(m.group()):
            word = m.group()
            digits = re.sub("[^0-9]", "", word)
            names.append([f"shape {shape(word)}", f"digits {min(len(digits), 20)}",
                          f"groups {[len(x) for x in re.findall('[0-9]+', word[:60])][:6]}",
                          f"checks {14 <= len(digits) <= 19 and luhn(digits)}",
                          f"place {min(len(names), 3)}", *(f"after {x}" for x in before)])
            places.append(m.span())
            start = m.end()
            start += text[start:start + 1] == " "
            before = []
        sequences.append(names)
        bounds.append(places)
        at = max(start, found.end())
    return sequences, bounds


def tag_words(places: list[tuple[int, int]], spans: list[Span]) -> list[str]:
    """Tags of successive words from the spans that cover them."""
    tags, last = [], None
    for start, end in places:
        over = next((s for s in spans if s[0] < end and start < s[1]), None)
        tags.append("O" if over is None else f"{'I' if over is last else 'B'}-{over[2]}")
        last = over
    return tags


def field_spans(text: str, field: RandomField) -> list[Span]:
    """Spans that the random field finds in one text."""
    sequences, bounds = telling_sequences(text)
    spans: list[Span] = []
    for places, tags in zip(bounds, field.decode(sequences)):
        open_span = None
        for (start, end), tag in zip(places, tags):
            if tag == "O":
                open_span = None
                continue
            end = start + len(text[start:end].rstrip("._-(+"))
            if open_span is not None and tag[0] == "I" and open_span[2] == tag[2:]:
                open_span[1] = end
            else:
                open_span = [start, end, tag[2:]]
                spans.append(open_span)
    return [tuple(s) for s in spans]


def all_spans(text: str, field: RandomField) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and those joined with the field's spans that touch none."""
    base = pattern_spans(text)
    by_start = sorted(base)
    starts, furthest = [b[0] for b in by_start], [0, *accumulate((b[1] for b in by_start), max)]
    added = [s for s in field_spans(text, field) if furthest[bisect_left(starts, s[1])] <= s[0]]
    return base, sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))


def example_table() -> list[tuple[str, list[Span]]]:
    """The built-in labelled lines."""
    out = []
    for line in EXAMPLES.strip().split("\n"):
        spans, text = [], ""
        for i, part in enumerate(re.split(r"[\[\]]", line)):
            if i % 2:
                spans.append((len(text), len(text) + len(part), "phone"))
            text += part
        out.append((text, spans))
    return out


def fit_personal_data(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS,
                      example_weight: int = 5) -> RandomField:
    """Train on a small labelled table: the built-in examples, and the number
    sequences of at most ``max_docs`` documents as the patterns label them."""
    rows = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    chosen = bounded_sample(rows.select("doc_id"), "doc_id", max_docs)

    def cut(part: TextSlice) -> dict:
        """Short extracts around telling words, so that little is collected."""
        out = []
        for text in part.texts():
            found = telling_sequences(text)[1][:20]
            out.append([text[max(0, p[0][0] - 24):p[-1][1] + 8] for p in found if p])
        return {"extracts": out}

    extracts = (map_texts(rows.join(chosen, "doc_id", "left_semi"), cut, "extracts array<string>")
                .orderBy("doc_id").toPandas()["extracts"])
    table = example_table() * example_weight
    table += [(x, pattern_spans(x)) for xs in extracts for x in xs]
    sequences, targets = [], []
    for text, spans in table:
        for names, places in zip(*telling_sequences(text)):
            if 0 < len(names) <= 12:
                sequences.append(names)
                targets.append(tag_words(places, spans))
    return fit_field(sequences, targets, TAGS)


def told(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, field: RandomField) -> DataFrame:
    """Counts per kind and digest of the pattern spans, and all spans as text,
    for every whole text.  Null and empty texts have none."""

    def find(part: TextSlice) -> dict:
        telling = count_between(TELLING_BYTES[part.data], part.offsets) > 0
        out: dict = {f"n_{kind}": [] for kind in KINDS} | {"base_sha256": [], "spans": []}
        for text in texts_where(part, telling):
            base, every = all_spans(text, field) if text else ([], [])
            for kind in KINDS:
                out[f"n_{kind}"].append(sum(s[2] == kind for s in base))
            out["base_sha256"].append(sha256(told(base).encode()).hexdigest())
            out["spans"].append(told(every))
        return out

    return map_texts(docs, find, ", ".join(f"n_{kind} bigint" for kind in KINDS)
                     + ", base_sha256 string, spans string")


def texts_where(part: TextSlice, wanted: np.ndarray) -> list[str]:
    """The wanted texts of a slice, and empty ones in place of the others."""
    bounds = part.offsets.tolist()
    return [part.data[a:b].tobytes().decode("utf-8", "replace") if ok else ""
            for a, b, ok in zip(bounds[:-1], bounds[1:], wanted.tolist())]


def mask_text(text: str, field: RandomField) -> str:
    pieces, at = [], 0
    for start, end, kind in all_spans(text, field)[1]:
        if start >= at:
            pieces += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def mask_personal_data(docs: DataFrame, field: RandomField) -> DataFrame:
    """The rows of ``docs`` with every span of their texts replaced by its kind
    in angle brackets, such as ``<email>``; a null text becomes empty."""

    def mask(part: TextSlice) -> tuple[pa.Array, None]:
        return pa.array([mask_text(t, field) if TELLING.search(t) else t for t in part.texts()],
                        pa.string()), None

    return rewrite_rows(docs, mask)


def document_personal_data(spark, tables_dir: str) -> DataFrame:
    """Personal data found in every document of a tables folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_personal_data(docs, fit_personal_data(docs))
