"""Count adjacent pairs in one block's sequence of ranks, using direct addressing where it is faster.

Ranks start at 1 and are assigned by descending frequency. A 0 is a *separator*, which no pair spans. The matrix of
all pairs is divided into tiles. Ranking by frequency concentrates most occurrences in a few tiles near the origin,
which are counted in dense arrays; pairs in all other tiles are counted by sorting into a sparse coordinate list.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.batches import numbers

SEPARATOR = 0
TILE_BITS = 8
# A dense array is cheaper than sorting once a tile has at least one occurrence per this many cells.
_CELLS_PER_OCCURRENCE = 8


def count_pairs(
    ranks: np.ndarray, tile_bits: int = TILE_BITS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left rank, right rank and count of each distinct pair. Tiles have side length ``2 ** tile_bits``."""
    positions = _pair_positions(ranks)
    left = ranks[positions].astype(np.int64)
    right = ranks[positions + 1].astype(np.int64)
    low_mask = (1 << tile_bits) - 1
    cell_bits = 2 * tile_bits
    grid_width = (right.max(initial=0) >> tile_bits) + 1
    tiles = (left >> tile_bits) * grid_width + (right >> tile_bits)
    cells = (left & low_mask) << tile_bits | right & low_mask

    unique_tiles, tile_indices = encode(tiles)
    is_dense = np.bincount(tile_indices) * _CELLS_PER_OCCURRENCE >= 1 << cell_bits
    in_dense = is_dense[tile_indices]
    dense_counts = np.bincount(
        (np.cumsum(is_dense) - 1)[tile_indices[in_dense]] << cell_bits | cells[in_dense]
    )
    dense_keys = np.flatnonzero(dense_counts)
    sparse_keys, sparse_counts = np.unique(
        (tiles << cell_bits | cells)[~in_dense], return_counts=True
    )

    rows, columns = np.divmod(
        np.append(
            numbers(unique_tiles)[is_dense][dense_keys >> cell_bits],
            sparse_keys >> cell_bits,
        ),
        grid_width,
    )
    cells = np.append(dense_keys, sparse_keys)
    left = rows << tile_bits | cells >> tile_bits & low_mask
    right = columns << tile_bits | cells & low_mask
    return left, right, np.append(dense_counts[dense_keys], sparse_counts)


def rank_pairs(ranks: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Build the next level's rank sequence from the pairs listed in ``left`` and ``right``.

    Each position holds the 1-based index of the listed pair that starts there, or ``SEPARATOR`` if there is none.
    """
    positions = _pair_positions(ranks)
    pair_ranks = np.full_like(ranks, SEPARATOR)
    indices = pc.index_in(
        pack_int32_pair(ranks[positions], ranks[positions + 1]),
        pa.array(pack_int32_pair(left, right)),
    )
    pair_ranks[positions] = numbers(indices.fill_null(-1)) + 1
    return pair_ranks


def drop_unpaired_ranks(ranks: np.ndarray) -> np.ndarray:
    """Keep only the ranks that belong to a pair, along with the separator preceding each run."""
    is_paired = np.zeros(len(ranks) + 1, bool)
    positions = _pair_positions(ranks)
    is_paired[positions] = is_paired[positions + 1] = True
    return ranks[is_paired[:-1] | is_paired[1:]]


def encode(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values in first-seen order and each value's index."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, numbers(encoded.indices)


def pack_int32_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of 32-bit integers into one 64-bit integer."""
    return left.astype(np.int64) << 32 | right


def _pair_positions(ranks: np.ndarray) -> np.ndarray:
    return np.flatnonzero((ranks[:-1] != SEPARATOR) & (ranks[1:] != SEPARATOR))
