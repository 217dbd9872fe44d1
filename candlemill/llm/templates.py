"""Convert texts to templates by replacing each number, name and unit with a typed placeholder (a slot)."""

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from candlemill.llm.words import (
    DIGIT,
    WindowHasher,
    Words,
    character_kinds,
    hash_spans,
    hash_windows,
    split_words,
)

PLAIN, NUMBER, NAME, UNIT = range(4)
WORDING, FULL_TEMPLATE, QUANTITY_TEMPLATE = range(3)

# English numerals.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen"""
# Units of length, mass, volume, time, money and physics. Matched only after a number, with an optional plural "s".
UNIT_WORDS = """mm cm m km in ft yd mi millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch
    inches foot feet yard mile mg g kg oz lb gram kilogram ounce pound ton tonne ml l liter litre milliliter
    millilitre cup pint quart gallon ms s sec min h hr second minute hour day week month year cent dollar euro yen
    usd eur gbp percent degree mph kph hz watt volt joule newton calorie byte kb mb gb tb"""
# English words that often start a sentence and are not treated as names when capitalised.
COMMON_WORDS = """a after all an and are as at before but by calculate can do does each every explain find for from
    given he her his how i if in is it its let my no of on or our she so solve suppose that the their then there
    these they this to was we what when where which while who why with write you your"""

_NUMBER_JOINERS = [ord(character) for character in " .,:/-"]
_NAME_JOINERS = [ord(character) for character in " -'"]


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens for a batch of texts. A word is stored as its hash and a slot as its type.

    ``values`` holds the hash of each slot's content and 0 elsewhere. ``owners`` holds each token's text index.
    """

    tokens: np.ndarray
    values: np.ndarray
    owners: np.ndarray
    view: int

    def windows(self, width: int, namespace: int) -> np.ndarray:
        """Hash each sliding window of ``width`` tokens. Hashes differ across views and namespaces (0 to 3)."""
        return self._marked(hash_windows(self.tokens, width), namespace)

    def spans(self, starts: np.ndarray, ends: np.ndarray, namespace: int) -> np.ndarray:
        """Compute the same hashes as :meth:`windows` for only the given token spans."""
        return self._marked(self._hasher(starts, ends), namespace)

    @cached_property
    def texts(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end offsets of each text with at least one token."""
        starts = np.flatnonzero(np.diff(self.owners, prepend=-1))
        return starts, np.append(starts, len(self.owners))[1:]

    def text_around(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the text containing each given token."""
        return self.owners.searchsorted(self.owners[indices]), self.owners.searchsorted(
            self.owners[indices], "right"
        )

    def slots_within(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened indices of the slots in the given spans, and the slot count per span."""
        slot_idx = np.flatnonzero(self.values)
        offsets = slot_idx.searchsorted(starts)
        counts = slot_idx.searchsorted(ends) - offsets
        return (
            slot_idx[
                np.repeat(offsets - np.cumsum(counts) + counts, counts)
                + np.arange(counts.sum())
            ],
            counts,
        )

    @cached_property
    def _hasher(self) -> WindowHasher:
        return WindowHasher(self.tokens)

    def _marked(self, hashes: np.ndarray, namespace: int) -> np.ndarray:
        hashes *= 8 * self.view + 2 * namespace + 1
        return hashes.view(np.int64)


def canonicalise(texts: pa.Array) -> tuple[Tokens, Tokens, Tokens]:
    """Return the wording, full template and quantity template views of the texts, ignoring case and punctuation.

    A name is a capitalised word not in ``COMMON_WORDS``. Adjacent numbers, or adjacent names, are merged
    into one slot, so ``1,250.5`` matches ``seven`` and ``Mary Ann`` matches ``Tom``. The quantity
    template has slots only for numbers and units, so lowercasing a text doesn't change it.
    """
    words = split_words(texts)
    hashes, starts = words.hashes(), words.starts
    types = np.full(len(starts), PLAIN, np.uint8)
    capitalised_idx = np.flatnonzero(words.written[starts] != words.folded[starts])
    is_title_case = (
        words.written[starts[capitalised_idx] + 1]
        == words.folded[starts[capitalised_idx] + 1]
    )
    types[
        capitalised_idx[
            is_title_case & ~_is_in_word_list(hashes[capitalised_idx], COMMON_WORDS)
        ]
    ] = NAME
    types[
        (character_kinds()[words.written[starts]] == DIGIT)
        | _is_in_word_list(hashes, NUMBER_WORDS)
    ] = NUMBER

    next_idx = (
        np.flatnonzero((types[:-1] != PLAIN) & (words.owners[:-1] == words.owners[1:]))
        + 1
    )
    after_number_idx = next_idx[types[next_idx - 1] == NUMBER]
    types[
        after_number_idx[
            _is_in_word_list(hashes[after_number_idx], UNIT_WORDS, ("", "s"))
        ]
    ] = UNIT

    same_type_idx = next_idx[
        (types[next_idx] == types[next_idx - 1])
        & (starts[next_idx] == words.ends[next_idx - 1] + 1)
    ]
    separators = words.written[starts[same_type_idx] - 1]
    merged_idx = same_type_idx[
        np.where(
            types[same_type_idx] == NUMBER,
            np.isin(separators, _NUMBER_JOINERS),
            np.isin(separators, _NAME_JOINERS),
        )
    ]
    return (
        Tokens(hashes, np.zeros(len(hashes), np.uint64), words.owners, WORDING),
        _with_slots(words, hashes, types, merged_idx, FULL_TEMPLATE),
        _with_slots(
            words,
            hashes,
            types * (types != NAME),
            merged_idx[types[merged_idx] != NAME],
            QUANTITY_TEMPLATE,
        ),
    )


def _with_slots(
    words: Words,
    hashes: np.ndarray,
    types: np.ndarray,
    merged_idx: np.ndarray,
    view: int,
) -> Tokens:
    """Replace each typed word with a slot. Words at ``merged_idx`` are merged into the preceding slot."""
    token_bounds = np.delete(np.arange(len(hashes) + 1), merged_idx)
    slot_idx = np.flatnonzero(types[token_bounds[:-1]])
    tokens = hashes[token_bounds[:-1]]
    values = np.zeros(len(token_bounds) - 1, np.uint64)
    tokens[slot_idx] = types[token_bounds[slot_idx]]
    values[slot_idx] = hash_spans(
        words.folded,
        words.starts[token_bounds[slot_idx]],
        words.ends[token_bounds[slot_idx + 1] - 1],
    )
    return Tokens(tokens, values, words.owners[token_bounds[:-1]], view)


def _is_in_word_list(
    hashes: np.ndarray, listed: str, endings: tuple[str, ...] = ("",)
) -> np.ndarray:
    table = _build_lookup_table(listed, endings)
    return table.take((hashes & (len(table) - 1)).view(np.int64)) == hashes


@cache
def _build_lookup_table(listed: str, endings: tuple[str, ...]) -> np.ndarray:
    """Build the smallest collision-free table of the listed words' hashes, indexed by their low bits."""
    hashes = np.unique(
        split_words(
            pa.array([word + suffix for word in listed.split() for suffix in endings])
        ).hashes()
    )
    size = 2
    while len(np.unique(hashes & (size - 1))) < len(hashes):
        size *= 2
    table = np.zeros(size, np.uint64)
    table[hashes & (size - 1)] = hashes
    return table
