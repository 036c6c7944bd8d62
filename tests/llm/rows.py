"""Small documents that the tests build, with the odd rows every operator has to bear."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ba be bi bo da de di do fa fe fi fo ga ge gi go".split() for b in "lam len lit lop rum ran".split()]


def sentence(seed: int, n: int) -> str:
    """Made-up words, always the same for a seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def odd_rows() -> list[tuple]:
    long_text = sentence(1, 30_000)
    return [
        (None, None, None, None, None), (None, "text without an id", "en", "a", 18), (1, None, "en", "a", 0), (2, "", "en", "a", 0), (3, " \n\t ", None, "a", 4),
        (4, "word", "en", None, 4), (4, "word", "en", None, 4), (5, long_text, "en", "b", len(long_text)), (6, "x" * 100_000, "en", "b", 100_000),
        (7, "é ü 漢字 \x00 a\nb\nc\nd", "de", "b", 16),
    ]
