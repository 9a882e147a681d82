"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "vö", "ré", "xi", "po", "du", "en"]

# Column names the operators use internally. Input columns with these names must not affect results.
CONFLICTING_COLUMN_NAMES = """
    row identity key size range shard slot fingerprint score spans rest doc text_hash words
    training ids place weight digest original _salt count
""".split()


def generate_text(seed, words):
    rng = random.Random(seed)
    lengths = (rng.randint(1, 4) for _ in range(words))
    return " ".join("".join(rng.choices(_SYLLABLES, k=length)) for length in lengths)


def make_edge_case_rows():
    """Return rows with nulls, blanks, one very long text, and duplicate texts, rows and ids."""
    shared_text = generate_text("shared", 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "ONE two  Über İß 😀\x1c\x00 "),
        (6, shared_text),
        (6, shared_text),
        (7, shared_text),
        (8, generate_text(8, 30)),
        (8, f"{generate_text(9, 20)} {shared_text}"),
        (None, shared_text),
        (None, generate_text(10, 40)),
        (None, None),
        (-(2**63), "a" * 300),
        (11, "a" * 3000),
        (12, generate_text(12, 200_000)),
        *((n, generate_text(n, n)) for n in range(13, 40)),
    ]


def table(spark, rows, **types):
    columns = list(zip(*rows)) or [()] * len(types)
    arrays = [pa.array(values, dtype) for values, dtype in zip(columns, types.values())]
    return spark.createDataFrame(pa.table(arrays, names=list(types)))


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` rows, adding columns with conflicting names."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
    rows = [(*row, *extra_columns) for row in rows]
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), **extra_columns)


def by_id(row):
    """Return a key that sorts rows by their leading id (nulls last), then by the other values."""
    return row[0] is None, row[0] or 0, *row[1:]


def binary(*texts):
    return pa.array([(text or "").encode() for text in texts], pa.binary())
