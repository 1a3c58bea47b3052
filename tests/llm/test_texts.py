"""Quality rules, boilerplate lines, personal data and licences against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from canopy.llm import licenses, line_dedup, personal_data, quality
from tests.llm.rows import corpus, odd_texts, prose

SPACE = "[\x20\x09-\x0d]+"


def counts(text: str) -> tuple:
    words = [w for w in re.split(SPACE, text) if w]
    lines = [line for line in text.split("\n") if re.sub(SPACE, "", line)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_quality_counts(spark):
    labels = spark.createDataFrame([(0, 1), (None, 1), (3, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.quality_verdicts(corpus(spark), labels).collect()}
    for i, text in enumerate(odd_texts()):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(text or "")
        assert r.kept != r.base_failed


def test_binomial_tail(spark):
    cases = [(5, 0), (50, 3), (4000, 12), (200_000, 1900)]
    df = spark.createDataFrame(cases, "n long, r long")
    for n, r, got in df.select("n", "r", quality.log_binomial_tail(F.col("n"), F.col("r"), 0.01)).collect():
        log = lambda i: math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.01) + (n - i) * math.log(0.99)
        top = max(map(log, range(r + 1)))
        assert math.isclose(got, top + math.log(sum(math.exp(log(i) - top) for i in range(r + 1))), rel_tol=1e-6, abs_tol=1e-9)


def test_cutoffs_keep_good_documents(spark):
    """Good documents have few symbols, bad ones many; one stratum has too few labels to prove anything."""
    docs = spark.range(12_000).selectExpr(
        "id as doc_id", "if(id % 100 = 7, 'few', 'many') as stratum", "100L as n_words", "500L as word_chars", "0L as n_capitals",
        "if(id % 2 = 0, id % 20, 100 + id % 50) as n_symbols", "0L as n_dup_lines", "0L as n_repeat_words", "10L as n_lines", "false as base_failed",
    )
    labels = spark.range(12_000).selectExpr("id as doc_id", "cast(id % 2 = 0 as int) as quality")
    judged = quality.judge(docs, quality.fit_cutoffs(docs, labels)).groupBy("stratum", F.expr("doc_id % 2 = 0").alias("good")).agg(F.avg(F.col("kept").cast("int")))
    assert {(s, g): k for s, g, k in judged.collect()} == {("many", True): 1.0, ("many", False): 0.0, ("few", False): 1.0}


def test_cutoffs_with_few_labels(spark):
    """Half of each stratum is good; a bad document has a symbol for each word more than a good one."""

    def kept(strata):
        rows = [(name, extra, i) for name, (n, extra) in strata.items() for i in range(n)]
        docs = spark.createDataFrame(rows, "stratum string, extra long, i long").selectExpr(
            "concat_ws('-', stratum, extra, i) as doc_id", "stratum", "i % 2 = 0 as good", "100L as n_words", "500L as word_chars", "0L as n_capitals",
            "100 * (extra + i % 2) as n_symbols", "0L as n_dup_lines", "0L as n_repeat_words", "10L as n_lines", "false as base_failed",
        )
        judged = quality.judge(docs, quality.fit_cutoffs(docs, docs.selectExpr("doc_id", "int(good) as quality")))
        return {(s, g): k for s, g, k in judged.groupBy("stratum", "good").agg(F.avg(F.col("kept").cast("int"))).collect()}

    enough_alone_or_together = {"own": (5000, 1), "a": (2000, 0), "b": (2000, 0), None: (2000, 0)}
    assert kept(enough_alone_or_together) == {(s, g): float(g) for s in enough_alone_or_together for g in (True, False)}
    one_short = {"own": (5000, 0), "larger": (6000, 1), "a": (200, 0)}
    assert kept(one_short) == {(s, g): float(g) for s in one_short for g in (True, False)}


def test_good_documents_keep_their_columns(spark):
    docs = corpus(spark)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    left = quality.good_documents(docs, labels)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, t in enumerate(odd_texts()) if not counts(t or "")[-1]}


def test_boilerplate_lines_go(spark):
    """Every page of one host has a footer; another line is on many copies of a single page."""
    texts = [f"{prose(i, 20)}\n  footer \nline {i}" for i in range(40)] + ["copied\nlines"] * 60 + [None, ""]
    docs = spark.createDataFrame([(i, t, "a.org") for i, t in enumerate(texts)] + [(500, "footer\nx", "b.org"), (501, "footer", None)], "id long, text string, host string")
    docs = docs.selectExpr("*", "1 as row", "2 as cleaned", "3 as boilerplate")
    got = {r.id: r.text for r in line_dedup.drop_boilerplate(docs, "host", "text").collect()}
    assert got == {i: t and t.replace("\n  footer ", "") for i, t in enumerate(texts)} | {500: "footer\nx", 501: "footer"}
    assert line_dedup.drop_boilerplate(docs.limit(0), "host", "text").columns == docs.columns


def test_small_sites_lose_boilerplate(spark):
    """A footer on all five pages of a site goes; a line that two pages share stays."""
    texts = [f"{prose(i, 20)}\n{'shared' if i < 2 else i}\nfooter" for i in range(5)]
    docs = spark.createDataFrame([(i, t, "a.org") for i, t in enumerate(texts)], "id long, text string, host string")
    got = {r.id: r.text for r in line_dedup.drop_boilerplate(docs, "host", "text").collect()}
    assert got == {i: t.removesuffix("\nfooter") for i, t in enumerate(texts)}


def test_visible_lines(spark):
    html = "<title>t</title><script>var t='</p>';</script><p>one <b>two</b> &amp;lt;</p><!-- x --><ul><li>three</li></ul>"
    assert spark.range(1).select(line_dedup.visible_lines(F.lit(html))).first()[0] == "one two &lt;\nthree"


#: Personal data made up for the tests.
PRIVATE = """Mail me@home.example.org, @a.b@c.d or x@y. From 10.0.0.255 and 10.0.0.256 or 1.2.3.4.5.6.7.8; card 4111 1111 1111 1111,
4111 1111 1111 1112. +49 (30) 1234-5678. +1 2 3. Account DE89 3704 0044 0532 0130 00, DE88 3704 0044 0532 0130 00. 0301 234 5678; phone: 0301 234 5678 ++1 é 012345678901 """


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """The four base kinds by the plain patterns that define them."""
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def right(kind, found):
        digits = [int(c) for c in found if c in "0123456789"]
        luhn = sum(d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}.get(kind, kind == "ip" and max(map(int, found.split("."))) <= 255 if kind == "ip" else False)

    return [(m.start(), m.end(), kind) for kind, p in kinds.items() for m in re.finditer(p, text) if right(kind, m[0])]


def test_personal_data(spark):
    texts = [*odd_texts(), PRIVATE, PRIVATE * 3, "a" * 100_000, "1" * 50_000, "+1" + " " * 50_000]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(corpus(spark, texts)).collect()}
    for i, text in enumerate(texts):
        base = sorted((s.start, s.end, s.kind) for s in got[i] if s.kind in personal_data.BASE_KINDS)
        assert base == sorted(plain_spans(text or "")) if len(text or "") < 30_000 else base == []
    added = [PRIVATE[s.start : s.end] for s in got[len(odd_texts())] if s.kind not in personal_data.BASE_KINDS]
    assert added == ["DE89 3704 0044 0532 0130 00", "0301 234 5678"]


def test_accounts_end_at_the_length_of_their_country():
    """The accounts are examples made up for the test, with right check digits."""
    accounts = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT611904300234573201", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]
    for text in (" BIC ".join(accounts) + " BIC", " ".join(accounts), "REF AB12 3456 " + " 2024 ".join(accounts), ", ".join(accounts)):
        assert [text[s["start"] : s["end"]] for s in personal_data.find_spans(text) if s["kind"] == "iban"] == accounts
    assert not [s for s in personal_data.find_spans("BE68 5390 0754 7034X, BE68 5390 0754 7035 BIC") if s["kind"] == "iban"]


def test_masking(spark):
    docs = corpus(spark, ["", None, "é a@b.cd, 10.0.0.1!", "none", "x 1.2.3.4"])
    got = personal_data.mask_personal_data(docs)
    assert got.columns == docs.columns
    assert [r.text for r in got.orderBy("doc_id").collect()] == ["", None, "é <EMAIL>, <IP>!", "none", "x <IP>"]


def test_licenses(spark):
    notice = licenses.TEMPLATES["bsd"].replace("binary", "other")
    texts = [*odd_texts(), prose(4, 3000) + " " + notice.upper() + prose(5, 500), "cc by cc by mit license", "apache licenses, GNU General-Public LICENSE", notice[:60]]
    got = {r.doc_id: r for r in licenses.scan_licenses(corpus(spark, texts)).collect()}
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
        places = [(k, label) for p, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        want = (len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None, ",".join(sorted({x for _, x in places})))
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == want
        assert got[i].labels == ("bsd" if i == len(odd_texts()) else want[-1])
    assert 0.8 <= got[len(odd_texts())].score < 1


def test_notices_equal_a_comparison_of_every_block_with_every_template(spark):
    # Made up: shuffled shares of template words between other words, about the threshold.
    rng, texts = random.Random(3), []
    words_of = lambda text: [w for w in re.split("[^a-z0-9]+", text.lower()) if w]
    for i in range(60):
        words = sorted(set(words_of(rng.choice(list(licenses.TEMPLATES.values())))))
        texts.append(" ".join(rng.sample(words, int(len(words) * rng.uniform(0.05, 1))) + prose(i, 20).split()))
    worded = corpus(spark, texts).select("doc_id", licenses.plain_words(F.col("text")).alias("words"))
    got = {(r.doc_id, r.label): r.share for r in licenses.notices(worded, licenses.TEMPLATES, 0.8).collect()}
    shares = {}
    for i, text in enumerate(texts):
        for label, template in licenses.TEMPLATES.items():
            tokens = set(words_of(template))
            shares[i, label] = len(tokens & set(words_of(text))) / len(tokens)
    assert got == {pair: share for pair, share in shares.items() if share >= 0.8 - 1e-9} and 5 < len(got) < 60

    # A rare first word alone makes no candidate: too few template words follow it.
    index = licenses.template_index(spark, worded, licenses.TEMPLATES).cache()
    found = {(r.doc_id, r.label) for r in licenses.candidates(worded, 100, index, 0.8).collect()}
    first = {r.label: {w.token for w in r.ordered[: len(r.ordered) - math.ceil(0.8 * len(r.ordered)) + 1]} for r in index.collect()}
    by_prefix = {(i, label) for i, text in enumerate(texts) for label in first if first[label] & set(words_of(text))}
    assert set(got) <= found < by_prefix and len(found) < len(by_prefix) / 2


def test_tables_without_rows(spark):
    none = corpus(spark).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert licenses.scan_licenses(none).count() == personal_data.find_personal_data(none).count() == quality.quality_verdicts(none, labels).count() == 0
