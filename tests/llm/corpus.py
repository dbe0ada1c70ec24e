"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from curbflow.llm.vocabulary import WORD_TOKENIZER_FILE, read_vocabulary

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "  Two\tWORDS \n",
    "It's 12.50 € – l'été, Straße İstanbul ΟΔΟΣ",
    "no break here\x1c\x85 \x00 é ́e",
    "日本語のテキスト。 🙂🙃 ▁ <|endoftext|> <unk>",
    "### $$$ <a>|&%*",
    "x" * 5000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_words(
    count: int, seed, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def prose(word_count: int, seed, alphabet: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    return " ".join(make_random_words(word_count, seed, alphabet))


def documents(spark, texts: list[str | None], ids=None, **columns: list) -> DataFrame:
    """Build a three-partition documents DataFrame, numbered from 0 unless ``ids`` is given."""
    data = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    return spark.createDataFrame(pa.table(data)).repartition(3)


def make_conflicting_columns(names: str, row_count: int) -> dict[str, list[str]]:
    """Build columns whose names collide with an operator's own, each filled with its name."""
    return {name: [name] * row_count for name in names.split()}


def token_ids(
    texts: list[str | None], file_name: str = WORD_TOKENIZER_FILE
) -> list[list[int]]:
    """Encode each full text with the tokenizers library and append the EOS token ID."""
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, file_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def reference_connected_components(ids, edges) -> dict:
    """Compute connected components by propagating the minimum label."""
    labels = {id_: id_ for id_ in ids}
    while pending_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def make_shared_phrase_lines(extra_count: int) -> tuple[list[str], list[str]]:
    """Return ``5 + extra_count`` lines sharing only one phrase, and copies of the first five.

    A copy has a typo in every word after the phrase, so it shares no other key with its original.
    """

    def make_line(seed: int, suffix: str) -> str:
        stems = ("".join(make_random_words(4, f"{seed}/{i}"))[:11] for i in range(12))
        return " ".join(["all rights reserved", *(stem + suffix for stem in stems)])

    return [make_line(seed, "a") for seed in range(5 + extra_count)], [
        make_line(seed, "b") for seed in range(5)
    ]
