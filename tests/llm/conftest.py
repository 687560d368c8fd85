import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string"


def row(doc_id, text, source="a"):
    return (doc_id, text, "en", source, None if text is None else len(text), "extra", "extra")


@pytest.fixture(scope="session")
def words():
    """Invented words."""
    rng = random.Random(3)
    return ["".join(rng.choice(["ba", "né", "ko", "ti", "ru", "sel"]) for _ in range(3)) for _ in range(400)]


@pytest.fixture(scope="session")
def odd_docs(spark, words):
    """Made-up documents: nulls, empty and very long texts, copies, near copies and repeated rows."""
    rng = random.Random(5)
    text = [" ".join(rng.choices(words, k=rng.randint(20, 120))) for _ in range(40)]
    rows = [row(k, t, rng.choice(["a", "b", "ß", None])) for k, t in enumerate(text)]
    rows += [row(100 + k, text[0]) for k in range(30)]
    for k in range(20):  # near copies of one text, each with a few words changed
        changed = (text[1] + " " + text[2]).split()
        for _ in range(k % 5):
            changed[rng.randrange(len(changed))] = rng.choice(words)
        rows.append(row(200 + k, " ".join(changed), "b"))
    rows += [row(300, None), row(301, ""), row(302, " \n\t"), row(303, "one two"), row(304, "One  two"), row(305, "x"),
             row(None, "no id"), row(None, None, None), row(306, "Ünï çødé\u2028 \x1c a\x85b <|endoftext|> it's  'S"),
             row(307, " ".join(rng.choices(words, k=60_000)), "b"), row(5, text[5]), row(5, text[5])]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
