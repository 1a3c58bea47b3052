"""Quality rules whose cut-offs are fitted to labelled documents with a guarantee.

Every document gets a few rates (symbols per word, share of repeated words, and
so on). A rule rejects documents above a cut-off. For each language and rate,
the tightest cut-off is taken for which labelled good documents prove, by the
exact binomial distribution, that at most a stated share of good documents is
rejected. All tests together err with at most a stated probability.

Cut-offs are tested from the loosest to the tightest, up to the first that is
not proven, so trying many of them needs no more labels than trying one.
Languages with too few labelled good documents to prove any cut-off share those
proven on a pool: all such languages and, while these are too few together, the
next larger ones. For them, the stated share holds for the pool, not for each.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.columns import words
from canopy.workspace import materialize, new_run_dir

#: Share of good documents that the fitted rules may reject, all rates together.
FALSE_REJECTIONS = 0.01
#: Probability that any fitted cut-off rejects more than its part of that share.
ERROR = 0.05
#: Cut-offs tried for each rate, from 0 to its scale.
STEPS = 64
#: Rates: a count, what it is divided by, and the largest cut-off tried.
RATES = {
    "symbols": ("n_symbols", "n_words", 4),
    "capitals": ("n_capitals", "word_chars", 1),
    "repeats": ("n_repeat_words", "n_words", 1),
    "duplicate_lines": ("n_dup_lines", "n_lines", 1),
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def characters(text: Column, kind: str) -> Column:
    """How many characters of a regular expression's character class ``text`` has."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{kind}]+", ""))


def repeated_words(window_hashes: Column, width: int) -> Column:
    """Words inside windows that occur twice or more, from the hash of the window at each word."""
    placed = F.array_sort(F.transform(window_hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(windows: Column) -> Column:
        same = lambda x, i, step: x["h"] == F.get(windows, i + step)["h"]
        return F.filter(windows, lambda x, i: F.coalesce(same(x, i, -1), F.lit(False)) | F.coalesce(same(x, i, 1), F.lit(False)))

    places = F.array_sort(F.transform(let(placed, repeated), lambda x: x["i"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last"))
    covered = F.aggregate(
        places, start, lambda a, i: F.struct((a["n"] + F.least(F.lit(width), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"]
    )
    return F.when(F.size(F.array_distinct(window_hashes)) < F.size(window_hashes), covered).otherwise(0)


def measure(docs: DataFrame, id_col: str, text_col: str, stratum_col: str, row: Column | None = None, width: int = 5) -> DataFrame:
    """(doc_id, stratum, row), the counts of each text and ``base_failed``; ``row`` is carried along."""
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(stratum_col).alias("stratum"),
        (F.lit(None) if row is None else row).alias("row"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    texts = texts.withColumn("words", words(F.col("text"))).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    )
    texts = texts.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    last = F.size("hashes") - width
    window = lambda i: F.xxhash64(*[F.get(F.col("hashes"), i + k) for k in range(width)])
    texts = texts.withColumn("windows", F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window)).otherwise(F.array().cast("array<long>")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")),
        "n_symbols": characters(F.col("text"), "#*$%&|<>"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("windows"), width),
        "n_capitals": characters(F.col("text"), "A-Z"),
        "n_lines": F.size("lines"),
    }
    # A generated row keeps later filters from being pushed down, where they would compute the counts again.
    counted = texts.select("doc_id", "stratum", "row", F.inline(F.array(F.struct(*[c.cast("long").alias(n) for n, c in counts.items()]))))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def step(rate: str) -> Column:
    """The lowest cut-off step at which the document passes; one without words or lines passes at all."""
    count, total, largest = RATES[rate]
    share = F.try_divide(F.col(count), F.col(total)) * (STEPS / largest)
    return F.coalesce(F.least(F.ceil(share), F.lit(STEPS)), F.lit(0)).cast("int")


def log_binomial_tail(n: Column, most: Column, p: float) -> Column:
    """Logarithm of the probability of at most ``most`` hits in ``n`` draws that each hit with probability ``p``."""
    none = n * F.log1p(F.lit(-p))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.ln((n - i + 1) / i * (p / (1 - p)))
        high, low = F.greatest(a["sum"], term), F.least(a["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    start = F.struct(none.alias("term"), none.alias("sum"))
    return F.when(most == 0, none).otherwise(F.aggregate(F.sequence(F.lit(1).cast("long"), most), start, add, lambda a: a["sum"]))


def fitting_groups(histogram: DataFrame, enough: float) -> DataFrame:
    """(member, pool, own, judged): whose labels cut-offs are fitted to, and whether they judge that stratum.

    A stratum with ``enough`` good documents is a group of its own. The pool has
    all others, and the smallest of the rest until it has enough.
    """
    sizes = histogram.where(F.col("rate") == next(iter(RATES))).groupBy(F.col("stratum").alias("member")).agg(F.sum("count").alias("n_good"))
    before = Window.orderBy("n_good", "member").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("n_smaller", F.coalesce(F.sum("n_good").over(before), F.lit(0)))
    alone = F.col("n_good") >= enough
    own = F.when(alone, F.struct(F.lit(False).alias("pool"), F.col("member").alias("own"), F.lit(True).alias("judged")))
    pool = F.when(~alone | (F.col("n_smaller") < enough), F.struct(F.lit(True).alias("pool"), F.when(F.lit(False), F.col("member")).alias("own"), (~alone).alias("judged")))
    return sizes.select("member", F.inline(F.array_compact(F.array(own, pool))))


def fit_cutoffs(measured: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """One row per stratum with a cut-off step for each rate; null where no cut-off is proven safe.

    ``labels`` has (doc_id, quality); a document is good if any of its labels is 1.
    Strata without a good document have no row.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    steps = F.explode(F.map_from_arrays(F.array(*map(F.lit, RATES)), F.array(*map(step, RATES)))).alias("rate", "step")
    histogram = measured.where("not base_failed").join(good, "doc_id").select("stratum", steps).groupBy("stratum", "rate", "step").count()
    histogram = materialize(histogram, posixpath.join(new_run_dir(measured.sparkSession, "quality"), "histogram"))
    allowed = false_rejections / len(RATES)
    # The pool is only used in place of a stratum, so there are never more sequences of tests than this.
    n_sequences = max(1, histogram.select("stratum").distinct().count()) * len(RATES)
    most = math.log(error / n_sequences)
    groups = fitting_groups(histogram, most / math.log1p(-allowed))
    tests = (
        histogram.join(groups, F.col("stratum").eqNullSafe(F.col("member")))
        .withColumn("cutoff", F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1))))
        .groupBy("pool", "own", "rate", "cutoff")
        .agg(
            F.sum("count").alias("n"),
            F.sum(F.when(F.col("step") > F.col("cutoff"), F.col("count")).otherwise(0)).alias("rejected"),
            F.collect_set(F.when(F.col("judged"), F.struct("stratum"))).alias("strata"),
        )
    )
    # A looser cut-off never rejects more, so all those looser than a proven one are proven too.
    proven = F.when(F.col("rejected") < allowed * F.col("n"), log_binomial_tail(F.col("n"), F.col("rejected"), allowed) <= most)
    tightest = [F.min(F.when((F.col("rate") == rate) & proven, F.col("cutoff"))).alias(f"{rate}_cutoff") for rate in RATES]
    cutoffs = tests.select("*", F.explode("strata").alias("member")).groupBy("member.stratum").agg(*tightest)
    return materialize(cutoffs, posixpath.join(new_run_dir(measured.sparkSession, "quality"), "cutoffs"))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: not failed, and no rate above the cut-off of its stratum."""
    fitted = cutoffs.withColumnRenamed("stratum", "fitted")
    kept = ~F.col("base_failed")
    for rate in RATES:
        kept &= step(rate) <= F.coalesce(F.col(f"{rate}_cutoff"), F.lit(STEPS))
    return measured.join(fitted, F.col("stratum").eqNullSafe(F.col("fitted")), "left").withColumn("kept", kept)


def quality_verdicts(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang"
) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every row.

    Null and empty texts have no words and fail. Strata short of labels, a null
    stratum included, are judged by cut-offs fitted to a pool of strata. The base
    rule alone judges strata without a good label, and those short of labels if
    all labels together are too few.
    Repeated rows are judged each; further columns are ignored.
    """
    folder = new_run_dir(docs.sparkSession, "quality")
    measured = materialize(measure(docs, id_col, text_col, stratum_col).drop("row"), posixpath.join(folder, "measured"))
    return judge(measured, fit_cutoffs(measured, labels))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    cutoffs = fit_cutoffs(measure(docs, id_col, text_col, stratum_col), labels)
    return judge(measure(docs, id_col, text_col, stratum_col, F.struct("*")), cutoffs).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, with cut-offs fitted to the labelled ones."""
    verdicts = quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
