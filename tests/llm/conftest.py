import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def made_up_texts():
    """Invented texts with copies, shared passages, long runs of one word and odd rows."""
    rng = random.Random(7)
    word = lambda: rng.choice(["the", "of", "Über", "a"]) if rng.random() < 0.4 else f"w{rng.randrange(3000)}"
    text = lambda n: " ".join(word() for _ in range(n))
    passage, line = text(80), text(60)
    rows = [text(rng.randrange(1, 400)) for _ in range(60)]
    rows += [f"{text(30)} {passage}\n{text(70)}" for _ in range(12)] + [f"{passage} {line}"] * 3
    rows += ["no " * n for n in (49, 50, 51, 130)] + [f"{text(5)} {line} {line} {line}", rows[0], rows[0] + " end"]
    rows += [None, "", " \t\n", "one", "ab cd", text(5000)]
    order = list(range(len(rows)))
    rng.shuffle(order)
    return [(k, rows[at]) for k, at in enumerate(order)]


@pytest.fixture(scope="session")
def documents(spark, made_up_texts):
    """The texts as a table with further columns, some named as results are."""
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 4}" if k % 5 else None, 0, "x", 1) for k, t in made_up_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "hits string, component_id int").repartition(3)
