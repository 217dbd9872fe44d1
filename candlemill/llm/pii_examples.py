"""Synthetic PII training examples for an unlabeled corpus, made by inserting generated values into its passages.

PII values appear with and without a preceding cue word. Hard negatives, such as dates, prices,
order numbers and checksums, teach the model what not to redact.
"""

import math
import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.llm.batches import Batches, map_batches, to_batches
from candlemill.llm.frames import sample_documents, store
from candlemill.llm.pii_spans import CUE_WORDS, Span
from candlemill.llm.words import decode

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# Template placeholders: each expands to a random character from its alphabet, and ``~`` to a word from the passage.
_ALPHABETS = {
    "#": string.digits,
    "%": string.digits[2:],
    "&": string.digits + "abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
# Formats that are PII in any context, unless a preceding cue word indicates otherwise.
_UNAMBIGUOUS_FORMATS = {
    "mailbox": [
        "~@~.com",
        "~.~@~.org",
        "~é##@~#.~.de",
        "~ [at] ~ [dot] com",
        "~(at)~.org",
        "~ at ~ dot net",
        "~ @ ~.com",
        "~.~{at}~{dot}~{dot}org",
        "~ AT ~ DOT com",
        "~ dot ~ at ~ dot org",
    ],
    "telephone": [
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0## #### ####",
        "0% ## ## ## ##",
        "0###/#######",
        "1-8##-###-####",
        "+# (###) ###-####",
        "+## ### #######",
        "00## ### ######",
        "+### ## ####",
    ],
    "account": [
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
        "^^## #### #### #### #### ##",
        "^^##^^^^" + "#" * 14,
    ],
    "identity": ["###-##-####"],
    "host": [
        "2&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
        "2&&&:&&&::&&&&:&&&",
        "fe80::&&&&:&&&&:&&&&:&&&&",
        "&&:&&:&&:&&:&&:&#",
        "1##[.]##[.]1##[.]##",
        "## dot 1## dot # dot ##",
    ],
    "secret": [
        "sk-#" + "*" * 31,
        "ghp_#" + "*" * 35,
        "AKIA^^#^^^^#^^^^^^#^",
        "xoxb-############-" + "*" * 24,
    ],
}
# Formats that are PII only after a cue word. A valid card number needs no cue.
_AMBIGUOUS_FORMATS = {
    "telephone": ["%#########", "0##########", "%##-####", "%## ### ####"],
    "account": ["#" * 8, "#" * 10, "#" * 12, "3" + "#" * 14, "#" * 16],
    "identity": ["^########", "^^######^", "### ## ####"],
    "secret": [
        "&" * 31 + "#",
        "#" + "&" * 39,
        "&" * 63 + "#",
        "#" + "*" * 19,
        "*" * 39 + "#",
        "#" + "*" * 42 + "=",
        "~#~~",
        "^~~##",
        "~~_####",
        "^~#@~#",
        "#" + "*" * 7,
        "*" * 11 + "#",
    ],
}
# Dates, times, ranges, amounts, versions, ISBNs, identifiers, paths and mentions.
_NON_PII_FORMATS = [
    "20##-0%-1#",
    "19##-1#-2#",
    "1#.0%.20##",
    "0%/2#/19##",
    "20##-0%-2# 1#:3#:0#",
    "1#:2#:4#",
    "20##0%1#",
    "19##-20##",
    "19## 19## 20##",
    "###-###",
    "%### - %###",
    "% ### ###",
    "%## ### ###",
    "%.###.###",
    "%####.##",
    "#.########",
    "##.######",
    "$%######",
    "## ## ## ##",
    "%# %## %# %##",
    "%.#.##",
    "#.##.#.%###",
    "%.#.%##.9##",
    "978-#-###-#####-#",
    "978##########",
    "16" + "#" * 8,
    "17" + "#" * 11,
    "%######",
    "&&&&&&&#-&&&&-4&&&-&&&&-&&&&&&&&&&&&",
    "~/~/~#/~",
    "~-~-~-20##",
    "~_~_~_v#",
    "~@#.#.##",
    "~ at ~.~",
    "~ @ #.##",
]
# Pairs of (text between the cue word and the value, text after the value).
_VALUE_DELIMITERS = (
    (" ", ""),
    (": ", ""),
    (" is ", ""),
    (' = "', '"'),
    ("=", ""),
    (" no. ", ""),
)
_ENDINGS = ("", "", "", ".", ",", "!!", ")")
_PASSAGE_WORDS = 12
_UNANNOTATED = re.compile(r"[0-9@]")


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 12_000, max_documents: int = 1000
) -> DataFrame:
    """Generate about ``n_examples`` rows of ``text`` and its PII ``spans`` from up to ``max_documents`` of ``docs``.

    Words containing a digit or an at sign are dropped from the passages, since they may be unlabeled PII. The
    result is deterministic for a given document sample, and is empty if no document has both an id and text.
    """
    sample = store(
        sample_documents(docs, docs.select("doc_id"), max_documents), "passages"
    )
    examples_per_doc = math.ceil(n_examples / max(sample.count(), 1))
    schema = pa.schema({"text": pa.string(), "spans": SPANS_TYPE})

    def generate_examples(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), decode(batch["text"])):
                rng = random.Random(doc_id)
                words = [
                    word
                    for word in text.split()
                    if len(word) < 40 and not _UNANNOTATED.search(word)
                ]
                yield from (
                    _generate_example(words, rng) for _ in range(examples_per_doc)
                )

    return map_batches(
        sample, lambda batches: to_batches(generate_examples(batches), schema), schema
    )


def _generate_example(words: list[str], rng: random.Random) -> tuple[str, list[Span]]:
    start = rng.randrange(max(len(words) - _PASSAGE_WORDS, 0) + 1)
    passage = words[start : start + _PASSAGE_WORDS]
    kind, template, cues = _sample_example_spec(rng)
    filler_words = re.findall("[a-z]{2,}", " ".join(passage).lower()) or ["name"]
    value = "".join(
        rng.choice(filler_words if char == "~" else _ALPHABETS.get(char, char))
        for char in template
    )
    opening, closing = rng.choice(_VALUE_DELIMITERS) if cues else ("", "")
    insert_at = rng.randint(0, len(passage))
    before = " ".join(
        [*passage[:insert_at], rng.choice(cues.split() or [""]) + opening]
    )
    after = " ".join([closing + rng.choice(_ENDINGS), *passage[insert_at:]])
    return before + value + after, (
        [Span(kind, len(before), len(before) + len(value))] if kind else []
    )


def _sample_example_spec(rng: random.Random) -> tuple[str | None, str, str]:
    """Sample an example's kind (None for a hard negative), format template and possible cue words."""
    non_pii_cues = rng.choice(["", CUE_WORDS["impersonal"]])
    draw = rng.random()
    if draw < 0.4:
        kind = rng.choice(list(_UNAMBIGUOUS_FORMATS))
        return (
            kind,
            rng.choice(_UNAMBIGUOUS_FORMATS[kind]),
            rng.choice(["", CUE_WORDS[kind]]),
        )
    if draw < 0.45:
        return (
            None,
            rng.choice(
                _UNAMBIGUOUS_FORMATS["telephone"] + _UNAMBIGUOUS_FORMATS["account"]
            ),
            CUE_WORDS["impersonal"],
        )
    if draw < 0.75:
        kind = rng.choice(list(_AMBIGUOUS_FORMATS))
        template = rng.choice(_AMBIGUOUS_FORMATS[kind])
        return rng.choice(
            [(kind, template, CUE_WORDS[kind]), (None, template, non_pii_cues)]
        )
    return None, rng.choice(_NON_PII_FORMATS), non_pii_cues
