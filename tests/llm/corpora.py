"""Small corpora for the tests. All texts are synthetic."""

import random

SYLLABLES = "ka ne lo mi ru sa te vo zu bé ña ok il an eu".split()
DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row lines salt pool spans section hashes fingerprint component_id n_removed removed_lines "
    "keep quality_score draw items best count node word n path block groups links n_best count_sum "
    "n_bytes n_tokens"
).split()


def generate_text(seed, num_words, words_per_line=None):
    """Generate deterministic synthetic text, with a line break every `words_per_line` words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    words = [word + "." if n % 11 == 10 else word for n, word in enumerate(words)]
    step = words_per_line or max(num_words, 1)
    return "\n".join(" ".join(words[n : n + step]) for n in range(0, num_words, step))


def generate_edge_case_text(seed, num_fragments):
    """Generate deterministic text from randomly sampled tokenizer edge cases."""
    fragments = [
        *" \n\t\r\x0b\x0c\x00\x1c\x7f\x85\u00a0\u1680\u180e\u2003\u2028\u200b\u3000\ufeff",
        *[" "] * 12,
        *"the The THE it 's 'S 'll n't aaaa aaaaa 7 2024 ½ ² ... ;) -- = ' \" ’ € ©".split(),
        *"é e\u0301 \u0301 İ ΟΔΟΣ ß ﬁ Å мир 漢字 한글 \u1112\u1161 😀 👩\u200d💻 \U000e0041".split(),
        *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| |> <s> </s> <unk> <0x41> </w>".split(),
    ]
    return "".join(random.Random(seed).choices(fragments, k=num_fragments))


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame of (doc_id, text) rows, plus extra columns with conflicting names."""
    df = spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA).coalesce(partitions)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def split_words(text):
    """Split text on ASCII whitespace and return the words as bytes."""
    return (text or "").encode().split()


EDGE_CASE_ROWS = [
    (None, generate_text("no id", 30)),
    (-(2**63), None),
    (-7, ""),
    (900, " \t\n\x0b\x0c\r "),
    (901, "one"),
    (902, "Two\u00a0halves ÉTÉ"),
    (903, "nul\x00byte \U0001f600 \x1c \u2028 end\r\n"),
    (904, "x" * 70_000 + " " + "x" * 69_999 + "y"),
    (905, generate_text("twice", 45, 9)),
    (905, generate_text("twice", 45, 9)),
    (2**63 - 1, generate_text("long", 30_000, 40)),
]
