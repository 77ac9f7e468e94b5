"""Small documents for tests, odd ones included. All of them are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string"


def odd_texts() -> list[str | None]:
    long = " ".join(f"w{i % 5000}" for i in range(60_000))
    return [
        None, "", " ", "\n\n", "one", "one two three four", "One Two three FOUR", "a b c d e", "   x　 \n y", "été  \n\n",
        "<|endoftext|> and <|endoftext|>\n\nmore", "don't --'s 'tis 'RE\n \n x1y2  3", "你好 \U0001f600 ́a", "same line\nsame line\n\nsame line", "# * $ | < >", long, long,
    ]


def random_texts(n: int, seed: int = 1, words: int = 60) -> list[str]:
    """Texts over a small vocabulary, many of them edited copies of earlier ones."""
    rng = random.Random(seed)
    out: list[str] = []
    for _ in range(n):
        if out and rng.random() < 0.6:
            text = rng.choice(out[-12:]).split(" ")
            for _ in range(rng.choice([0, 1, 1, 2, 6])):
                text[rng.randrange(len(text))] = f"x{rng.randrange(1000)}"
        else:
            text = [f"v{rng.randrange(300)}" for _ in range(rng.randint(3, 2 * words))]
        out.append(" ".join(text))
    return out


def documents(spark, texts, **columns):
    """Rows numbered from 0; further columns are constants that clash with nothing the operators may need."""
    from pyspark.sql import functions as F

    rows = [(i, t, None, f"host{i % 3}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).withColumns({k: F.lit(v) for k, v in columns.items()})
