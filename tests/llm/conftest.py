"""Small tables with odd rows for the text operators; workers find the library by PYTHONPATH."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
if ROOT not in os.environ.get("PYTHONPATH", "").split(os.pathsep):
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


def sentence(r: random.Random, n: int) -> str:
    return " ".join(r.choice("the river runs under an old stone bridge near our town while birds sing and children play".split()) for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Made-up documents: nulls, blanks, copies, near copies, shared passages, one long text, odd characters."""
    r = random.Random(5)
    base = [sentence(r, r.randrange(1, 120)) for _ in range(60)]
    passage = sentence(r, 30)
    texts = [*base, *base[:15], *(t.replace(" ", "\n", 1) for t in base[:8]), None, "", " \t\n", "word", "two words", "!!! 123",
             *(f"{sentence(r, 9)} {passage} {sentence(r, 7)}" for _ in range(8)), " ".join(base * 8), "aaaaaaa  b\u3000c \xa0 d\u00e0 e",
             "Gr\u00fc\u00dfe aus K\u00f6ln, \u65e5\u672c\u8a9e \U0001f44d <|endoftext|> it's 3 o'clock", *(" ".join(base[20:24])[:-k] for k in range(1, 6))]
    return [(i, t, ("en", "de", None)[i % 3], f"s{i % 4}", len(t or ""), "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with a column whose name some results use too."""
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, keep_id string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.filter("doc_id < 0")


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
