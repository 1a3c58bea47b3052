"""Boilerplate of web pages against a plain count of lines by site; all pages are made up for the test."""

from __future__ import annotations

import random
import time
from collections import defaultdict

from pyspark.sql import functions as F

from canopy.llm.line_dedup import pages_without_boilerplate, visible_lines


def site_pages() -> list[tuple[int, str | None, list[str]]]:
    """Pages of a large site, small ones, and pages without a host; some are copies, some have repeated lines."""
    rng, pages = random.Random(5), []
    hosts = ["Big.org"] * 6 + ["small.net", "tiny.com:80", None]
    for i in range(300):
        lines = [f"own {i} {k}" for k in range(rng.randrange(4))] + [f"menu {k}" for k in range(12) if rng.random() < k / 40]
        rng.shuffle(lines)
        pages.append((i, rng.choice(hosts), lines + lines[:1]))
    return pages + [(1000 + i, *pages[i % 7][1:]) for i in range(60)]


def test_lines_above_the_ratio_go(spark, tmp_path):
    pages = site_pages()
    rows = [(i, host and f"https://{host}/p?{i}", "".join(f"<p>  {line} </p>\n" for line in lines)) for i, host, lines in pages]
    spark.createDataFrame([*rows, (5000, "https://Big.org", None)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    texts, found = defaultdict(set), defaultdict(int)
    for _, host, lines in pages:
        texts[host].add(tuple(lines))
    texts["Big.org"].add(())
    for host, different in texts.items():
        for text in different:
            for line in set(text):
                found[host, line] += 1
    gone = {key for key, n in found.items() if key[0] and n >= 3 and n > 0.1 * len(texts[key[0]])}
    assert gone and len(gone) < len(found)
    expected = {i: (len(lines), "\n".join(line for line in lines if (host, line) not in gone)) for i, host, lines in pages}
    got = {r.page_id: r for r in pages_without_boilerplate(spark, str(tmp_path)).collect()}
    assert {i: (r.n_lines, r.text) for i, r in got.items()} == expected | {5000: (0, "")}
    assert all(r.n_dropped == r.n_lines - len(r.text.splitlines()) for r in got.values())


def test_long_pages_take_linear_time(spark):
    """White space, open tags and open scripts by the hundred thousand."""
    pages = ["a" + " " * 1_000_000 + "b", "<" * 500_000, "<a " * 300_000, "<script>" * 100_000, "x<!-- " * 100_000, "</script" + " " * 500_000]
    spark.range(1).select(visible_lines(F.lit("<p>a</p>"))).collect()
    start = time.monotonic()
    rows = spark.createDataFrame([(p,) for p in pages], "html string").select(F.length(visible_lines(F.col("html")))).collect()
    assert len(rows) == len(pages) and time.monotonic() - start < 20
