import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture()
def prose():
    """A function that makes texts of random words; the same ones on each run."""
    chance = random.Random(7)

    def text(n_words: int, vocabulary: int = 5000) -> str:
        return " ".join(f"w{chance.randrange(vocabulary)}" for _ in range(n_words))

    return text
