"""Small test corpora and reference implementations of the operators.

All texts here are synthetic.
"""

import random
import re
import string
from functools import cache

import numpy as np
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from tallyweave.llm import bpe
from tallyweave.llm.queries import BYTE_RANKS, WORD_TOKENIZER
from tallyweave.llm.tables import DOCUMENTS_SCHEMA, get_tokenizer_path
from tests.helpers import table

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in or ül".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names the operators also use, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = """
    row_key document copies kept keep_id score label size sources count n word window shingle
    content length first digest seniority holder bucket token_ids n_tokens least most col draw end
    _salt _hash _slice _word
""".split()


def generate_text(seed, n_words):
    """Generate sentences of synthetic words, a few of which are very frequent."""
    rng, words = random.Random(seed), []
    for n in range(n_words):
        syllables, length = (
            (_SYLLABLES[:4], 1) if rng.random() < 0.3 else (_SYLLABLES, 3)
        )
        word = "".join(rng.choices(syllables, k=length))
        words.append(word.capitalize() if n % 9 == 0 else word + "." * (n % 9 == 8))
    return " ".join(words)


def junk(seed, n_words):
    """Generate noise text from random digits and symbols."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("0123456789#$%&*@", k=6)) for _ in range(n_words)
    )


def replace_words(text, *positions):
    """Replace the words at the given positions with words that occur nowhere else."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}of{'and'.join(map(str, positions))}"
    return " ".join(words)


# Longer than the chunks that tasks process.
LONG_TEXT = generate_text("long", 450_000)

EDGE_CASE_ROWS = [
    (7, generate_text(1, 40), "en", "web", 1),
    (7, generate_text(1, 40), "en", "web", 1),
    (7, generate_text(2, 30), None, "books", None),
    (None, generate_text(1, 40), "en", None, 2),
    (None, None, None, None, None),
    (-(2**63), "", "", "", 0),
    (2**63 - 1, " \t\r\n\v\f", "en", "web", 6),
    (3, None, "en", "web", 0),
    (4, "One", "en", "books", 3),
    (5, "İstanbul ÀB c d\x1ce\x85f 日本語 🙂\x00 é it's", "tr", "wiki", 9),
    (6, LONG_TEXT, "en", "books", 9),
]


def documents(spark, texts):
    """Build a three-partition DataFrame of the texts, with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


def make_edge_case_documents(spark, records=EDGE_CASE_ROWS):
    """Build documents with nulls, duplicates, empty and long texts, and conflicting column names."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return (
        table(spark, DOCUMENTS_SCHEMA, records)
        .withColumns(extra_columns)
        .repartition(2)
    )


def sort_rows(records):
    """Sort tuples in the same order as ``tests.helpers.rows``."""
    return sorted(records, key=lambda row: [(x is not None, x) for x in row])


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@cache
def library_bpe():
    ranks = bpe.read_ranks(get_tokenizer_path(BYTE_RANKS))
    return tiktoken.Encoding(
        "ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library_tokenizer(name=WORD_TOKENIZER):
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_with_library(text, name=WORD_TOKENIZER):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
