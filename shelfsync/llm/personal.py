"""Personal data in texts: strict formats, and looser candidates judged by boosted trees.

E-mail addresses, IP addresses, card and phone numbers in their strict formats
are always found. Generators with high recall propose further spans, which may
overlap: phone numbers without a country code, cards with unusual separators,
IPv6 addresses and e-mail addresses written to evade robots. Boosted trees
judge each one by its format and the words around it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.llm import words
from shelfsync.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place in KINDS, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start at the first digit of a run, which keeps the search linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_LOOSE = (
    (0, re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[{](?:at|AT|@)[)\]}] ?[A-Za-z0-9-]{1,63}"
                   r"(?: ?(?:\.|[(\[{](?:dot|DOT|\.)[)\]}]) ?[A-Za-z0-9-]{1,63}){1,8}")),
    (1, re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:{1,2}){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")),
)
_GROUP = re.compile(r"[0-9]++")
#: What may stand between neighbouring groups of digits, and how many digits there may be, in a loose card or phone number.
_NUMBERS = ((2, re.compile(r"[ ./_-]{1,3}"), range(13, 20)), (3, re.compile(r"\)?[ ./-]{0,2}\(?"), range(7, 14)))
_MOST_DIGITS = 19
#: Candidates judged at once.
_AT_ONCE = 10_000
_LOOSE_SIGN = re.compile(r"[0-9]{2}|[(\[{](?:at|AT|@)[)\]}]")
_FOR = re.compile(r"\b(?:tel|phone|call|mobile|cell|fax|sms|whatsapp|telefon|contact|card|visa|mastercard|amex|"
                  r"karte|mail|e-mail|write|ip|host|address)\b")
_AGAINST = re.compile(r"\b(?:order|isbn|issn|version|invoice|total|price|id|no|nr|number|date|page|serial|ref|sku|"
                      r"eur|usd|from|year|code|time|mac)\b|[$€£#=]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    twice = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """All spans in the strict formats, ordered by start and kind."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _number_spans(text: str) -> Iterator[Span]:
    """Every run of neighbouring groups of digits that has as many digits as a card or phone number."""
    groups = [m.span() for m in _GROUP.finditer(text)]
    for i, (start, end) in enumerate(groups):
        before = text[max(0, start - 2):start]
        if before[-1:].isalpha() or before[-1:] == "," and before[:1].isdigit():
            continue
        digits, kinds = end - start, _NUMBERS
        for k in range(i, len(groups)):
            if k > i:
                gap = text[end:groups[k][0]] if groups[k][0] - end <= 4 else ""
                kinds = [x for x in kinds if gap and x[1].fullmatch(gap)]
                end = groups[k][1]
                digits += end - groups[k][0]
            if not kinds or digits > _MOST_DIGITS:
                break
            if digits < 7 or text[end:end + 1].isalpha():
                continue
            for kind, _, allowed in kinds:
                if digits in allowed:
                    opened = before[-1:] == "+" or before[-1:] == "(" and ")" in text[start:end]
                    yield start - opened, kind, end


def loose_spans(text: str) -> list[Span]:
    """Candidates of the generators; they may overlap each other and the strict spans."""
    if not _LOOSE_SIGN.search(text):
        return []
    return [*((m.start(), kind, m.end()) for kind, pattern in _LOOSE for m in pattern.finditer(text)), *_number_spans(text)]


def _features(text: str, span: Span) -> list[float]:
    start, kind, end = span
    part, before = text[start:end], text[max(0, start - 30):start].lower()
    after = text[end:end + 12].lower()
    left, right = re.search(r"([0-9]+)[ ()./_-]{1,3}$", before), re.match(r"[ ()./_-]{1,3}([0-9]+)", after)
    gaps = re.findall(r"[^0-9]+", part.strip("("))
    groups = re.findall(r"[0-9]+", part)
    digits = "".join(groups)
    return [kind, len(part), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
            part.startswith("0"), part.startswith("("), part.startswith("+"), before.endswith("+"), part.count(":"), part.count("."), part.count("-"), part.count(" "),
            part.count("/"), bool(digits) and luhn(digits), bool(re.match(r"(?:19|20)[0-9]{2}\b", part)),
            bool(_FOR.search(before)), bool(_AGAINST.search(before)), bool(_AGAINST.search(after)),
            before[-1:].isalnum(), sum(c.isalpha() for c in part), len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0,
            len(left[1]) if left else 0, len(right[1]) if right else 0, bool(right) and right[1].startswith("0"),
            sum(g.startswith("0") for g in groups[1:]), len(set(gaps)), part.count("(") - part.count(")"),
            bool(left) and bool(re.search(r"[./_-]$", before)), bool(right) and after[0] in "./_-"]


def labelled_texts(n: int = 1500, seed: int = 11) -> Iterator[tuple[str, set[tuple[int, int]]]]:
    """Made-up phrases to learn from, each with the places of the personal data in it.

    They hold personal data in a loose format, other numbers after it or not, or something that looks like it.
    """
    for parts in _phrases(n, seed):
        text, places = "", set()
        for part, personal in parts:
            if personal:
                places.add((len(text), len(text) + len(part)))
            text += part
        yield text, places


def _phrases(n: int, seed: int) -> Iterator[list[tuple[str, bool]]]:
    rng = np.random.default_rng(seed)
    fill = lambda form: re.sub("9", lambda _: str(rng.integers(0, 10)), form)
    pick = lambda *options: options[rng.integers(len(options))]
    for _ in range(n):
        name, host = pick("ann", "li.wei", "j_ortiz", "sam42"), pick("mail", "post-office", "example")
        card = fill("4999 9999 9999 999")
        check = next(str(d) for d in range(10) if luhn(re.sub(" ", "", card) + str(d)))
        phone = lambda: fill(pick("(099) 999-9999", "099 999 9999", "0999/9999999", "099-999-9999", "0999 99999999", "999.999.9999",
                                  "099 9999999", "0999 9999999", "09 99 99 99 99", "09.99.99.99.99", "1-999-999-9999",
                                  "099 999999", "0999 999999", "+1 (999) 999-9999", "+49 999 9999999"))
        later = lambda: pick("", "", fill(pick(" 19.39", " 9", " 99", " 2029", " 19:39", " 999", " 19.09.2029", ", 99 people", " and 9999")))
        call = pick("call ", "tel ", "phone: ", "fax ", "mobile ", "telefon ")
        yield [(call, False), (phone(), True), (later(), False)]
        between = pick(" ", " ", " / ", ", ", " or ")
        more = [(between, False), (phone(), True)] * 2 if rng.random() < 0.5 else [(between, False), (phone(), True)]
        yield [(call, False), (phone(), True), *more, (later(), False)]
        yield [(pick("card ", "visa ", "pay by card: "), False), (re.sub(" ", pick("/", ".", " - ", "_", " "), card + check), True),
               (pick("", "", fill(pick(" 09/29", " 999", " 2029"))), False)]
        yield [(pick("write to ", "mail ", ""), False), (f"{name} {pick('(at)', '[at]', '{at}')} {host} {pick('(dot)', '[dot]')} com", True)]
        yield [(pick("host ", "ip ", "from ", ""), False), (":".join(f"{rng.integers(4096, 65536):x}" for _ in range(8)), True)]
        yield [(pick("order ", "no ", "serial ", "id ", "ref ", "", "the ") + fill(pick("99999999", "9999999999", "999-9999999", "9999 9999 9999 9998")), False)]
        yield [(pick("isbn ", "", "see ") + fill(pick("978-9-99-999999-9", "978 9 9999 9999 9")), False)]
        yield [(pick("on ", "date ", "", "from ") + fill(pick("2019-09-19", "19.09.2019", "2019-09-19 12", "2009/2010 2011")), False)]
        yield [(pick("at ", "time ", "") + fill(pick("12:39:49", "09:19:29", "1:2:3")), False)]
        yield [(pick("version ", "build ", "", "release "), False), (fill(pick("199.199.9.9999", "9.9.9999.999", "99.9.999.9999")), False)]
        yield [(pick("total ", "price ", "$", "") + fill(pick("9999999.99", "9 999 999", "99 999 999")), False)]
        yield [(pick("mac ", "") + ":".join(f"{rng.integers(16, 256):x}" for _ in range(6)), False)]


@lru_cache(maxsize=1)
def fit_candidates(precision: float = 0.99) -> tuple[BoostedTrees, np.ndarray]:
    """The trees, and for each kind the lowest score at which that share of held-out spans is right."""
    rows, labels = [], []
    for text, places in labelled_texts():
        for span in loose_spans(text):
            rows.append(_features(text, span))
            # A part of what was meant, or more than it, is wrong.
            labels.append((span[0], span[2]) in places)
    x, y = np.array(rows, float), np.array(labels, float)
    held = np.arange(len(x)) % 4 == 0
    trees = BoostedTrees(x[~held], y[~held])
    score, limits = trees.score(x[held]), np.ones(len(KINDS))
    for kind in range(len(KINDS)):
        mine = x[held][:, 0] == kind
        order = np.argsort(-score[mine])
        right = np.cumsum(y[held][mine][order]) / np.arange(1, mine.sum() + 1)
        good = np.flatnonzero(right >= precision)
        if len(good):
            limits[kind] = max(0.5, score[mine][order][good[-1]])
    return trees, limits


def find_spans(text: str, trees: BoostedTrees, limits: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The strict spans, and all spans: the strict ones with the best candidates that overlap nothing chosen before."""
    strict = strict_spans(text)
    loose = loose_spans(text)
    if not loose:
        return strict, strict
    taken = bytearray(len(text))
    for start, _, end in strict:
        taken[start:end] = b"\1" * (end - start)
    loose = [c for c in loose if taken.find(1, c[0], c[2]) < 0]
    if not loose:
        return strict, strict
    score = np.concatenate([trees.score(np.array([_features(text, c) for c in loose[at:at + _AT_ONCE]], float))
                            for at in range(0, len(loose), _AT_ONCE)])
    chosen: list[Span] = []
    for k in np.argsort(-score, kind="stable"):
        start, kind, end = loose[k]
        if score[k] >= limits[kind] and taken.find(1, start, end) < 0:
            chosen.append(loose[k])
            taken[start:end] = b"\1" * (end - start)
    return strict, sorted(strict + chosen)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in the whole text of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone``, the spans in strict formats; ``base_sha256``, a digest of
    these; and ``spans``, all spans as ``kind:start:end`` in code points, joined
    by commas. A null or empty text has no spans.
    """
    trees, limits = fit_candidates()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            found = [find_spans(t or "", trees, limits) for t in batch["text"].to_pylist()]
            counts = [pa.array([sum(k == kind for _, k, _ in strict) for strict, _ in found], pa.int64()) for kind in range(4)]
            yield pa.record_batch(
                [batch["doc_id"], *counts,
                 pa.array([hashlib.sha256(_written(strict).encode()).hexdigest() for strict, _ in found], pa.string()),
                 pa.array([_written(spans) for _, spans in found], pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with each span in ``text`` replaced by its kind, such as ``[EMAIL]``.

    ``n_chars``, if there is such a column, follows the new text. Null texts stay null.
    """
    trees, limits = fit_candidates()

    @F.pandas_udf("string")
    def redact(texts):  # type: ignore[no-untyped-def]
        def one(text: str | None) -> str | None:
            out, at = [], 0
            for start, kind, end in find_spans(text, trees, limits)[1] if text else ():
                if start >= at:
                    out.append(text[at:start] + f"[{KINDS[kind].upper()}]")
                at = max(at, end)
            return "".join(out) + text[at:] if out else text
        return texts.map(one, na_action="ignore")

    out = docs.withColumn("text", redact("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
