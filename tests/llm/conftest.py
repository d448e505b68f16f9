from __future__ import annotations

import pytest

# Documents made up for the tests: copies, near copies, nulls, blanks and one long text.
WORDS = "the quick brown fox jumps over a lazy dog while seven green birds sing near old stone bridges in early spring".split()


def _text(seed: int, n: int) -> str:
    return " ".join(f"{WORDS[(seed * 7 + i * i) % len(WORDS)]}{(seed * 31 + i) % 97}" for i in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    passage = _text(99, 60)
    base = _text(1, 120)
    found = {
        1: base, 2: base, 3: base.replace("dog", "cat", 1), 4: None, 5: "", 6: " \n\t ", 7: "one two", 8: "ONE two",
        9: _text(2, 80) + "\n" + passage, 10: passage + "\n" + _text(3, 90), 11: _text(4, 30000), 12: "ünïcode  日本 🙂 it's 12\r\n\r\nx ",
        13: _text(5, 51), 14: _text(5, 50), 15: _text(4, 30000), -3: "one two",
    }
    return found


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, text, "en", f"src{i % 3}", "kept") for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, name string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
