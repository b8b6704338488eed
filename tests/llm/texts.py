"""Synthetic texts and reference tokenizers shared by the tests."""

import base64
import random
from functools import cache
from pathlib import Path

import regex
import tiktoken
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from gangway.llm.pretokens import SPLIT_PATTERN
from gangway.llm.tables import RANK_FILE, TOKENIZER_FILE, vocabulary_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Same words here.",
    "Same words here.",
    "It's ÉTÉ — 漢字 😀\0 don't  stop\n\n\n'LL 12½",
    "before<|endoftext|>after <|endoftext|><|endoftext|>",
]

# Short texts biased towards edge cases in pre-tokenization and overlapping BPE merges.
edge_case_text_strategy = st.lists(
    st.sampled_from([*"  \n\t''stmdrevla1é.!=\xa0\u3000\x1c\x85漢😀\0"])
    | st.sampled_from(["aaaa", "===", "'re", "'ll", " 's", "<|endoftext|>"])
    | st.characters(codec="utf-8"),
    max_size=12,
).map("".join)


def generate_text(num_words: int, seed: int, vocabulary: int = 3000) -> str:
    """Generate synthetic words of one to three syllables, skewed towards low vocabulary indices."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    rng = random.Random(seed)

    def index_to_word(index: int) -> str:
        quotient, remainder = divmod(index, len(syllables))
        return (index_to_word(quotient) if quotient else "") + syllables[remainder]

    return " ".join(
        index_to_word(int(vocabulary * rng.random() ** 2)) for _ in range(num_words)
    )


@cache
def long_text() -> str:
    """Return a text longer than the slices that workers split their batches into."""
    return generate_text(250_000, seed=0)


def words_of(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's columns, each set to its own name."""
    return df.withColumns({name: lit(name) for name in names})


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def tiktoken_of(file_name: str = RANK_FILE) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(vocabulary_path(file_name)).read_bytes().splitlines())
    return tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )
