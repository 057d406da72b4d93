"""Small test corpora. All texts are synthetic."""

import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.helpers import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "shard digest score toxic kept row turn node segment training text_hash count start salt class_id".split()


def generate_text(seed, num_words, vocab_size=3000):
    """Generate random text with a heavily skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


EDGE_CASE_ROWS = [
    (-7, None),
    (0, ""),
    (1, " \t\n "),
    (2, "One"),
    (3, "Twice the very same row."),
    (3, "Twice the very same row."),
    (
        4,
        "Ünïcode ΣΊΣΥΦΟΣ 中文 😀\u00a0no-break\u3000wide\x00nul\r\n\r\n<|endoftext|> it's  done , ",
    ),
    (5, generate_text(5, 60_000)),
    (6, "a" * 20_000),
    (7, "one id"),
    (7, "with two texts"),
    (2**40, "far out"),
    (None, "a row without an id"),
]


def normalize_rows(rows):
    """Drop rows with a null id and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def documents(spark, rows):
    """Create a DataFrame of ``(doc_id, text)`` rows, plus null columns whose names conflict with internal ones."""
    return create_df(spark, rows, "doc_id long, text string").withColumns(
        {name: lit(None).cast("string") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_sample_rows(extracts_dir):
    table = pq.read_table(f"{extracts_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def generate_edge_case_texts(count):
    """Generate texts by concatenating fragments that trigger pre-tokenizer edge cases."""
    fragments = [
        *" \n\taB.,'1é\u00a0\u2003\u3000\x1c\x85Σİ😀中\x00",
        "  ",
        "'s",
        "e\u0301",
        "<|endoftext|>",
        "<|",
        "aaaa",
    ]
    fragments += ["The", "'S", "J\u030c", "<|ENDOFTEXT|>"]
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


def encode_with_reference_tokenizer(tokenizer_path, texts):
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(tokenizer_path).encode_batch(
            list(texts), add_special_tokens=False
        )
    ]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def as_lists(ragged):
    return [row.tolist() for row in np.split(ragged.values, ragged.offsets[1:-1])]
