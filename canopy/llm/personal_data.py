"""Personal data in texts: patterns propose spans, checksums confirm them, context decides the doubtful ones."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.columns import id_and_text
from canopy.workspace import ship_package

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Proposed at every word, as what looks like an account can hide the start of a true one.
IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b)")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?0[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9])")

#: Characters of an account number by country, without spaces.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
#: Kinds in the order of reports, with the score of a span without context.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.4}
#: These kinds need no context.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Words that raise the score of a span when they stand shortly before it.
CONTEXT = {
    "email": ("mail", "contact", "kontakt"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "local_phone": ("phone", "tel", "call", "mobile", "fax"),
}
CONTEXT_CHARS, CONTEXT_BONUS, ACCEPTED = 40, 0.3, 0.6
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From each domain the name before it is read backwards, so long texts without a domain cost nothing."""
    last = 0
    for match in EMAIL_DOMAIN.finditer(text):
        start = at = match.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            last = match.end()
            yield start, last


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Country and check digits go last, letters count from 10; the number leaves 1."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def is_card(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and luhn(digits)


def is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def is_iban(found: str) -> bool:
    account = found.replace(" ", "")
    return 15 <= len(account) <= 34 and len(account) == IBAN_LENGTHS.get(account[:2], len(account)) and mod_97(account)


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Each proposal is cut to the account length of its country, as words and numbers after an account look like more of it."""
    last = 0
    for match in IBAN.finditer(text):
        start, end = match.span(1)
        places = [i for i in range(start, end) if text[i] != " "]
        end = places[: IBAN_LENGTHS.get(text[start : start + 2])][-1] + 1
        if start >= last and not text[end : end + 1].isalnum() and is_iban(text[start:end]):
            last = end
            yield start, last


CHECKS = {"ip": (IP, is_ip), "card": (CARD, is_card), "phone": (PHONE, is_phone), "local_phone": (LOCAL_PHONE, is_phone)}


def find_spans(text: str) -> list[dict]:
    """All confirmed spans by start, then kind."""
    found = [(kind, start, end) for kind, find in (("email", emails), ("iban", ibans)) for start, end in find(text)]
    for kind, (pattern, check) in CHECKS.items():
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if check(m[0])]
    spans = []
    for kind, start, end in found:
        before = text[max(0, start - CONTEXT_CHARS) : start].lower()
        near = any(re.search(rf"\b{word}", before) for word in CONTEXT[kind])
        score = min(1.0, SCORES[kind] + CONTEXT_BONUS * near)
        if kind in BASE_KINDS or score >= ACCEPTED:
            spans.append({"kind": kind, "start": start, "end": end, "score": score})
    order = list(SCORES)
    return sorted(spans, key=lambda s: (s["start"], order.index(s["kind"])))


def spans_of(text: Column) -> Column:
    """The spans of a text column: kind, start and end in characters, and score."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([find_spans(text.as_py()) for text in texts], SPAN_TYPE)

    return find(text)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each run of overlapping spans replaced by the kind of the first, as in ``<EMAIL>``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def add(a: Column, s: Column) -> Column:
        between = F.concat(a["done"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        done = F.when(s["start"] >= a["at"], between).otherwise(a["done"])
        return F.struct(done.alias("done"), F.greatest(a["at"], s["end"]).alias("at"))

    return F.aggregate(spans, start, add, lambda a: F.concat(a["done"], F.substring(text, a["at"] + 1, F.length(text))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) for every row.

    Null and empty texts have no spans; repeated rows are searched each;
    further columns are ignored.
    """
    ship_package(docs.sparkSession)
    return id_and_text(docs, id_col, text_col).select("doc_id", spans_of(F.col("text")).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in the text; all columns and rows stay, null texts too."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    rows = rows.withColumn("spans", spans_of(F.coalesce("text", F.lit(""))))
    text = F.when(F.size("spans") > 0, masked(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return rows.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of those found without context."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
