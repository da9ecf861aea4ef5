"""Small test corpora. Every text, insult and credential in these tests is synthetic."""

import random

from tests.factory import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
INSULTS = ["blockhead", "nincompoop", "dunderpate", "numbskull", "halfwit"]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """row serial bucket digit n kept keep_id fingerprint component score verdict slot shard
    spans token length size pool offset ids both result key content payload _salt a.b""".split()

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "the same words again"),
    (5, "the same words again"),
    (5, "other words under that id"),
    (None, "the same words again"),
    (None, None),
    (-(2**62), "\ufeffnaïve 数据 😀\x00 <|endoftext|>"),
    (2**62 + 1, " ".join(f"word{n}" for n in range(150_000))),
]


def documents(spark, records):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs or plain texts."""
    pairs = [r if isinstance(r, tuple) else (n, r) for n, r in enumerate(records)]
    return make_df(spark, pairs, DOCUMENTS_SCHEMA)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words, a few of them common and many rare."""
    syllables = "ba ne ti ko lu ma ri so ve du pä ño".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def add_insults(rng: random.Random, text: str) -> str:
    words = text.split(" ")
    for insult in rng.sample(INSULTS, 3):
        words.insert(rng.randrange(len(words)), insult + rng.choice(["", "s", "!"]))
    return " ".join(words)
