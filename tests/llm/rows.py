"""Small corpora made up for the tests, odd rows included."""

from __future__ import annotations

import random


def prose(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Random words made up for the tests, with sentences and lines."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeilnorst", k=1 + rng.randrange(8))) for _ in range(vocabulary)]
    text = []
    for i in range(n_words):
        text.append(rng.choice(words) + rng.choice(["", "", "", "", ",", ".", ".\n" if i % 7 == 0 else ""]))
    return " ".join(text)


def edited(text: str, seed: int, share: float) -> str:
    """``text`` with a share of its words replaced."""
    rng = random.Random(seed)
    return " ".join(f"x{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split(" "))


def odd_texts() -> list[str | None]:
    long = prose(1, 60_000)
    base = prose(2, 400)
    return [
        None, "", " \t\n", "one", "one two three", "one  two\tthree", "a b c d", "A b C d", base, base, base.replace(" ", "  "),
        *[edited(base, s, 0.01 * s) for s in range(12)], long, long, edited(long, 5, 0.002), prose(3, 50), "\x1c\x1d x y   z\u0085",
        "déjà vu İSTANBUL ǅ 日本語 " * 5, "Released under the MIT License. Licensed under CC BY-NC 4.0.", "x" * 20_000,
        "buy now! " * 60, "<|endoftext|> and <|endoftext|>", "a\r\nb\r\na\r\n", "12\n12\n\n12 \n", "#$% &|<> * x y z a b c d e f",
    ]


def corpus(spark, texts=None, extra: bool = True):
    """The texts as documents; with columns of names that operators use themselves."""
    rows = [(i, t, ["en", "de", None][i % 3], f"host{i % 2}") for i, t in enumerate(odd_texts() if texts is None else texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    if extra:
        df = df.selectExpr("*", "'x' as kept", "1 as row", "2 as words", "3 as band", "4 as sequence_id", "5 as host", "6 as spans", "7 as id")
    return df.repartition(3)
