"""Small test corpora. All texts are synthetic, and the unusual characters are deliberate."""

from __future__ import annotations

import random
import re

import pyarrow as pa

# Extra columns whose names collide with those the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row_no key document kept keep_id group_size content content_hash variant fingerprint component
    contested score measures n_words n_tokens size shard slot piece length offset ids word count
    host path paths confirmed _place _salt _word _bits
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\tthree",
    "  leading and trailing  ",
    "ÄÖÜ äöü İstanbul ß \U0001f3c6 e\u0301 ﬁn",
    "no\u00a0break \u00a0 next\u0085line \u2028 wide\u3000 space \x1c unit \x00 nul",
    "it's  <|endoftext|> we'll<|endoftext|>  <s> </s> <unk> ▁ mark",
    "a #b *c* $5 & <d> | 10%\n\nsame line\nsame line\n \n \nsame line\r\nsame line",
    "春眠不觉晓处处闻啼鸟" * 30,
    "x" * 3000,
    " " * 300 + "far\n\n\n   \n apart" + " " * 77,
]


def split_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_random_text(seed, n_words):
    """Generate a text of random words, in which short words tend to repeat."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo pe du an el".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return edge-case rows: unusual and long texts, null ids, and duplicate texts, ids and rows."""
    duplicate_text = make_random_text(1, 80)
    long_text = make_random_text(2, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        duplicate_text,
        duplicate_text,
        *(make_random_text(seed, 60) for seed in range(3, 9)),
    ]
    rows = [(7 * i - 20, text) for i, text in enumerate(texts)]
    duplicate_id_rows = [(500, make_random_text(9, 70))] * 3 + [
        (500, make_random_text(10, 70))
    ]
    return (
        rows
        + duplicate_id_rows
        + [
            (None, duplicate_text),
            (None, make_random_text(11, 70)),
            (None, make_random_text(11, 70)),
        ]
    )


def make_table(**columns):
    """Build an Arrow table from the given columns plus extra columns with conflicting names."""
    n_rows = len(next(iter(columns.values())))
    extra_columns = {
        name: pa.array([name] * n_rows, pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return pa.table(columns | extra_columns)


def make_documents_table(rows):
    ids, texts = zip(*rows) if rows else ((), ())
    return make_table(
        doc_id=pa.array(ids, pa.int64()), text=pa.array(texts, pa.string())
    )


def make_documents_df(spark, rows):
    return spark.createDataFrame(make_documents_table(list(rows))).coalesce(2)


def collect_ids_and_texts(docs):
    """Collect (doc_id, text) tuples, asserting that the other columns are unchanged."""
    rows = docs.collect()
    assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert all(list(row[2:]) == CONFLICTING_COLUMN_NAMES for row in rows)
    return [tuple(row[:2]) for row in rows]
