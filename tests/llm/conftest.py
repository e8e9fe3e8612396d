import random

import pytest

SYLLABLES = "the of and ing tion er on an re st en at ed ha nd th".split()


@pytest.fixture(scope="session")
def prose():
    """Makes up word sequences for the tests."""

    def make(seed, words):
        r = random.Random(seed)
        return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def corpus(prose):
    """Made-up documents: copies, near copies, shared passages, null, empty, short and long texts."""
    base = [prose(i, 60 + 7 * i) for i in range(24)]
    shared = prose("shared", 45)
    texts = [*base, base[3], base[3], base[5].replace("the", "The", 1), base[7] + " more words here", f"{base[8]} {shared} {base[9]}"]
    texts += [f"{shared}\n{prose(99, 50)}", shared, None, "", " \n\t ", "a", "a b", "x " * 3000, prose("long", 9000), "é ñ 中文 🙂", "$$$ 123"]
    return list(enumerate(texts))
