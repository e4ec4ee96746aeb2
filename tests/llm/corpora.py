"""Synthetic texts and Python reference implementations shared by the tests."""

from __future__ import annotations

import random
import re
from functools import cache

from tokenizers import Tokenizer

from lakepub.llm.tokenizing import tokenizer_path
from lakepub.runtime import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "One",
    "It's  CAFÉ time,  naïve\n\n\n İstanbul ΟΔΟΣ \r\n é ́x 12345 ",
    "日本語のテキスト 🙂🙂 nul\x00byte \x1c x\u0085 y　 z",
    "a\n\n<|endoftext|>  b  <|endoftext|>",
    "x" * 5000,
    "la " * 3000,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 2000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        make_word(int(vocab_size * rng.random() ** 2)) for _ in range(num_words)
    )


def make_word(word_id: int) -> str:
    return "".join(
        "ba de fi go hu ka le mi no pu".split()[int(digit)] for digit in str(word_id)
    )


def documents(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


@cache
def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def encode(name: str, text: str | None):
    return load_tokenizer(name).encode(text or "", add_special_tokens=False)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in parent}
