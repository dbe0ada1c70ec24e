"""Separate a message's original text from its quoted passages."""

import re
import unicodedata
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column

from curbflow.llm.words import sanitise_text
from curbflow.llm.workers import make_arrow_udf

_QUOTE_MARKERS = re.compile(r"(?: {0,3}>)*")
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|schrieb|a écrit|escribió) ?:\s*$")
_CODE_FENCE = "```"
_SENTENCE_END = re.compile(r"[.!?]\s|。")
_WORD = re.compile(r"\w+")
_MIN_SENTENCE_WORDS = 5

_PARSED_SCHEMA = (
    "body string, passages array<struct<level:int, digest:long, words:int>>"
)
_PASSAGE_TYPE = pa.struct(
    {"level": pa.int32(), "digest": pa.int64(), "words": pa.int32()}
)
_PARSED_TYPE = pa.struct({"body": pa.string(), "passages": pa.list_(_PASSAGE_TYPE)})


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return the quote level and content of each line, with leading ``>`` markers stripped.

    Markers inside fenced code blocks are treated as code. Attribution lines such as "Kim wrote:"
    are dropped when they introduce a deeper quote level.
    """
    lines: list[tuple[int, str]] = []
    in_code_block, last_nonblank_index = False, None
    for line in text.split("\n"):
        markers = "" if in_code_block else _QUOTE_MARKERS.match(line)[0]
        level = markers.count(">")
        content = line[len(markers) :]
        if (
            not level
            and line.lstrip().startswith(_CODE_FENCE)
            and line.count(_CODE_FENCE) == 1
        ):
            in_code_block = not in_code_block
        if content.strip():
            if last_nonblank_index is not None:
                last_level, last_content = lines[last_nonblank_index]
                if last_level < level and _ATTRIBUTION.search(last_content):
                    del lines[last_nonblank_index]
            last_nonblank_index = len(lines)
        lines.append((level, content))
    return lines


def _extract_passages(paragraph: str) -> list[list[str]]:
    """Return word lists for a paragraph and its longer sentences, ignoring case and punctuation."""
    normalised = unicodedata.normalize("NFKC", paragraph).casefold()
    sentences = [
        _WORD.findall(sentence) for sentence in _SENTENCE_END.split(normalised)
    ]
    paragraph_words = [word for sentence in sentences for word in sentence]
    return [
        paragraph_words,
        *(words for words in sentences if len(words) >= _MIN_SENTENCE_WORDS),
    ]


def _parse_message(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    lines = parse_quote_levels(text)
    passages = {
        (level, xxhash.xxh3_64_intdigest(" ".join(words).encode()) - 2**63, len(words))
        for (level, _), group in groupby(
            lines, lambda line: (line[0], not line[1].strip())
        )
        for words in _extract_passages(" ".join(content for _, content in group))
        if words
    }
    body = "\n".join(content for level, content in lines if not level)
    return body.strip("\r\n"), sorted(passages)


def parse_quotes(text: Column | str = "text") -> Column:
    """Parse a message into a struct of its ``body`` (quotes removed) and hashed ``passages``.

    A passage is a paragraph or a sentence of at least five words, so quotes still match after being
    rewrapped or trimmed. Its ``level`` is 0 for original text, 1 for a quote, 2 for a nested quote,
    and so on.
    """

    def parse_batch(messages: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_message(message) for message in messages.to_pylist()], _PARSED_TYPE
        )

    return make_arrow_udf(parse_batch, _PARSED_SCHEMA)(sanitise_text(text))
