"""Helpers for building small synthetic test corpora."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa

from lapledger.llm.tables import SCHEMAS

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sa",
    "vé",
    "dor",
    "in",
    "ß",
    "pe",
    "zu",
    "an",
    "ol",
    "chi",
    "ba",
]
_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def generate_text(seed, n_words):
    """Generate deterministic random text. Different seeds are very unlikely to produce the same word sequence."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(f"{seed}/{i}", 1)
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def make_document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents():
    """Return documents covering nulls in each column, blank and long texts, unusual characters and duplicate rows/IDs."""
    duplicate_row = make_document(9008, generate_text("repeated", 90))
    return [
        make_document(9000, None),
        make_document(9001, ""),
        make_document(9002, " \n\t\r\n\v\f "),
        make_document(9003, "one"),
        make_document(9004, generate_text("no language", 60), lang=None),
        make_document(9005, generate_text("no source", 60), source=None),
        make_document(None, generate_text("no id", 60)),
        make_document(None, None, None, None),
        make_document(
            9006, "\n".join(generate_text(f"long {line}", 50) for line in range(1200))
        ),
        make_document(
            9007,
            "Ünï\u00a0code \U0001f3c1\U0001f3c1 İ\u2028x \x00 \x1c\x85 end\r\n\n"
            + "x" * 3000,
        ),
        duplicate_row,
        duplicate_row,
        make_document(9009, generate_text("same id", 40)),
        make_document(9009, generate_text("same id, other text", 45), source="Other"),
    ]


def create_documents_df(spark, rows):
    """Create a documents DataFrame with up to three partitions from row tuples."""
    types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64())
    table = pa.Table.from_pylist(
        [dict(zip(_COLUMNS, row)) for row in rows], pa.schema(zip(_COLUMNS, types))
    )
    return spark.createDataFrame(table, SCHEMAS["documents"]).coalesce(3)


def to_multiset(rows):
    """Convert a DataFrame or an iterable of tuples to a multiset of rows."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
