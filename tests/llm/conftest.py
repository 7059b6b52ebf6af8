import os
import re

import pytest


@pytest.fixture(scope="session")
def vocab_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, very long, repeated, and near copies of one."""
    words = [f"w{k % 97}x{k}" for k in range(60)]
    near = [*words[:59], "other"]
    return [None, "", " \n\t ", "one", "one", "two words", " ".join(words), " ".join(words).upper(),
            " ".join(near), " ".join(words[30:]), "a" * 3000, "é ü 日本 😀 ½ " * 800,
            *[" ".join([*words[:k], "new", *words[k + 1:]]) for k in (0, 1, 58)]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with columns whose names an operator might want for itself."""
    rows = [(k, t, "x", [1]) for k, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, ids array<int>")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def shingles():
    def of(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    return of
