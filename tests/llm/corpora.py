"""Small test corpora. All texts are synthetic, including the malformed ones."""

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": ["th", "er", "ing", "and", "sh", "wo", "ly"],
    "bb": ["ción", "que", "ña", "os", "ll", "ado", "mi"],
    "cc": ["да", "ни", "ко", "ст", "ря", "же", "бу"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    " two\tWORDS\n",
    "12345 !!! ... |",
    "no break em\u0085next\x1cfile\x00null",
    "ΟΔΟΣ İstanbul ǅ ß café ́alone 漢字かな 👩‍👩‍👧 ²³ Ÿÿ µ",
    "it's they'RE we'll.'s <|endoftext|>a<|startoftext|> <|ENDOFTEXT|> a.b, Éé?!",
    "line\nline\n\n \n \nline\r\nline",
    "x" * 5000,
    "echo " * 3000,
    "tick tock tack " * 400,
]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = [
    "score",
    "kept",
    "keep_id",
    "digest",
    "fingerprint",
    "spans",
    "start",
    "ids",
    "row",
    "rank",
    "count",
    "label",
    "metadata",
    "learns",
    "group_size",
    "_slice",
    "a.b",
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ", ", ".\n"]) for word in words
    ).strip()


def mixed_texts() -> dict[int, str | None]:
    """Generate texts with exact duplicates, near duplicates, shared passages and edge cases.

    The document ids are non-sequential and include negative and very large values.
    """
    rng = random.Random(1)
    passage = generate_text(99, 60)
    texts = [generate_text(seed, rng.randint(15, 300)) for seed in range(30)]
    texts += [
        texts[0],
        texts[0],
        texts[1].replace(" ", "  "),
        texts[2].replace(" ", "", 1),
    ]
    texts += [f"{generate_text(50, 900)} {suffix}" for suffix in ("a", "b", "c d")]
    texts += [
        f"{generate_text(seed, 25)} {passage}\n{generate_text(-seed, 5)}"
        for seed in range(60, 66)
    ]
    texts += [
        f"{generate_text(70, 30)} and again {generate_text(70, 30)}",
        generate_text(71, 6000),
        *EDGE_CASE_TEXTS,
    ]
    doc_ids = rng.sample(range(-20, 200), len(texts) - 2) + [2**62, -(2**62)]
    return dict(zip(doc_ids, texts))


def documents(spark: SparkSession, texts: dict, lang: str | None = "aa") -> DataFrame:
    rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA).repartition(2)


def make_dirty_documents(clean_df: DataFrame) -> DataFrame:
    """Duplicate every row, then add a row with a null id and columns with conflicting names."""
    null_id_df = make_df(
        clean_df.sparkSession, [(None, "has no id", None, None, None)], DOCUMENT_SCHEMA
    )
    extra_columns = [
        create_map(lit("key"), lit(name)).alias(name) for name in CONFLICTING_COLUMNS
    ]
    return (
        clean_df.union(clean_df)
        .union(null_id_df)
        .coalesce(2)
        .select("*", *extra_columns)
    )
