"""Small test inputs for the corpus operators. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from hypothesis import strategies as st
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t\u00a0\u3000  x  ",
    "We're sure they'll say it's 1234.5, isn't it?!",
    "ÉCOLE e\u0301cole İstanbul ΣΊΣΥΦΟΣ Straße",
    "日本語の文章。😀👩\u200d👩\u200d👧",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "aaaaaaaaaaaaaaaaaaaaa ========= .......",
    "\x00\x1c\x0b\x85\r\n",
    "repeated row",
    "repeated row",
]

# Fragments that trigger tokenizer edge cases when concatenated.
_FRAGMENTS = [
    *" \n\t\u00a0\u3000\x1c\x0b\x85'sa.!)=1ÉßİΣ😀\0",
    *(
        "  ",
        "re",
        "ll",
        "aa",
        "the",
        "e\u0301",
        "...",
        "23",
        "<|endoftext|>",
        "<|",
        "|>",
        "日本",
        "--",
    ),
]
tricky_texts = st.lists(
    st.sampled_from(_FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def find_component_min_ids(ids: list, edges: set[tuple[int, int]]) -> list:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    min_ids = list(ids)
    while unconverged_edges := [
        (src, dst) for src, dst in edges if min_ids[src] != min_ids[dst]
    ]:
        for src, dst in unconverged_edges:
            min_ids[src] = min_ids[dst] = min(min_ids[src], min_ids[dst])
    return min_ids


def run_concurrently(**jobs: Callable[[], object]) -> dict:
    """Run small jobs concurrently and return their futures by name. Query planning dominates, so they overlap well."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}
