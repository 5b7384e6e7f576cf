"""Small made-up corpora for the tests, with odd rows: null and empty texts, ties and repeated rows."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, words string, size string"


def sentence(rng: random.Random, n: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def frame(spark, rows):
    """Rows of (doc_id, text, source) as a documents table with extra columns of common names."""
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t), "x", "y") for i, t, s in rows], COLUMNS)


def corpus(seed: int = 3, n: int = 60) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(i, "\n".join(sentence(rng, rng.randrange(1, 40)) for _ in range(rng.randrange(1, 9))), rng.choice(["a", "b", "é", None])) for i in range(n)]
    rows += [(n, None, "a"), (n + 1, "", "b"), (n + 2, " \n\t ", None), (n + 3, "one", "a"), (n + 4, rows[3][1], "a"), (n + 5, "ü € 𝄞 " * 30, "b")]
    return rows
