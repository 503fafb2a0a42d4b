"""Small test corpora. All words and edge-case texts are synthetic."""

import random

from tests.comparing import data_dir

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "12 345 !?",
    "  two  spaces \n\n and\n \ntrailing  ",
    "it's 'll don't  'S ...'ve",
    "no\u00a0 \u00a0break\u2003 wide \u3000 next\u0085 line",
    "<s> a  <|endoftext|>b\n\n<|endoftext|> </s><unk><0x41> <|end",
    "▁ marks▁▁ in ▁text",
    "漢字かな😀🧬 ﬁ İß \x00\x00 \x1c \ufeff\ufffd",
    " " * 70 + "x" + "=" * 90 + "a" * 300,
]


def generate_words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def generate_fuzz_texts(count: int, seed: int = 0) -> list[str]:
    """Generate random texts from fragments that tokenizers handle differently."""
    rng = random.Random(seed)
    fragments = [
        *" \n\t.,'-=0é漢▁<|sa\u00a0",
        "  ",
        " the",
        "ing",
        "tion",
        "'s",
        "<|endoftext|>",
        "\r\n",
        "😀",
        "12",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(count)]


def documents(spark, texts, num_partitions: int = 3):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )


def read_test_table(spark, name: str, scale: str = "sf0.01"):
    return spark.read.parquet(f"{data_dir(scale)}/{name}.parquet")


def with_conflicting_columns(df, *extra_cols: str):
    """Add columns whose names collide with the operators' temporary columns, and one whose name needs quoting."""
    common_cols = ["row", "n", "key", "id", "count", "_lane", "_word", "a.b"]
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in dict.fromkeys([*common_cols, *extra_cols])
        ),
    )


def shingles(text: str | None, size: int = 5) -> list[tuple]:
    words = (text or "").lower().encode().split()
    return [
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    ]
