"""Byte-pair merging with a segment tree over byte positions.

Each leaf stores the rank of the pair that starts at its position, with that position in the low
bits, and each internal node stores the minimum of its children. The root is therefore the leftmost
pair of lowest rank. The remaining tokens form a doubly linked list, and a merge updates three
leaves: those of the merged token, the removed right token and the left neighbour. A piece of n
bytes takes O(n log n) steps.

Position 0 and the positions after the piece are padded with ``NO_TOKEN``, which never merges.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np

ID_BITS = 24
NO_TOKEN = (1 << ID_BITS) - 1
# Maximum tree depth at which a rank and a position can be packed into 31 bits.
MAX_LANE_DEPTH = 7


def pair_key(left, right):
    """Pack two token ids into one integer key. Also works element-wise on arrays."""
    return left << ID_BITS | right


def merge_piece(ids: list[int], merges: Mapping[int, int]) -> list[int]:
    """Merge one piece of any length. ``merges`` maps ``pair_key`` to the merged id (its rank)."""
    depth = (len(ids) + 1).bit_length()
    width = 1 << depth
    tokens = [NO_TOKEN, *ids] + [NO_TOKEN] * (width - len(ids))
    next_pos = list(range(1, width + 1))
    prev_pos = list(range(-1, width))

    def compute_leaf(pos: int) -> int:
        rank = merges.get(pair_key(tokens[pos], tokens[next_pos[pos]]), NO_TOKEN)
        return rank << depth | pos

    tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while (merged_id := tree[1] >> depth) != NO_TOKEN:
        pos = tree[1] & (width - 1)
        removed_pos = next_pos[pos]
        tokens[pos], tokens[removed_pos] = merged_id, NO_TOKEN
        next_pos[pos] = next_pos[removed_pos]
        prev_pos[next_pos[pos]] = pos
        for changed_pos in (removed_pos, pos, prev_pos[pos]):
            node = width + changed_pos
            min_value = compute_leaf(changed_pos)
            while node and tree[node] != min_value:
                tree[node] = min_value
                node, min_value = node >> 1, min(min_value, tree[node ^ 1])
    return [token for token in tokens if token != NO_TOKEN]


def merge_piece_batch(
    lanes: np.ndarray, lookup_ranks: Callable[[np.ndarray], np.ndarray]
) -> None:
    """Merge a batch of short pieces in place, vectorised with one row and one tree per piece.

    The row length must be a power of two. ``lookup_ranks`` returns the merged id for each
    ``pair_key``, or ``NO_TOKEN``. Tokens removed by a merge are set to ``NO_TOKEN``.
    """
    num_pieces, width = lanes.shape
    depth = width.bit_length() - 1
    trees = np.full((num_pieces, 2 * width), NO_TOKEN << depth, np.int32)
    ranks = lookup_ranks(pair_key(lanes[:, :-1], lanes[:, 1:]).ravel()).reshape(
        num_pieces, width - 1
    )
    trees[:, width:-1] = ranks << depth | np.arange(width - 1)
    for level in reversed(range(depth)):
        children = trees[:, 2 << level : 4 << level]
        trees[:, 1 << level : 2 << level] = np.minimum(
            children[:, 0::2], children[:, 1::2]
        )

    tokens = lanes.reshape(-1)
    nodes = trees.reshape(-1)
    next_pos = np.arange(1, lanes.size + 1)
    prev_pos = np.arange(-1, lanes.size - 1)

    def update_trees(
        roots: np.ndarray, positions: np.ndarray, new_ranks: np.ndarray | int
    ) -> None:
        node = positions & (width - 1)
        min_values = new_ranks << depth | node
        node += width
        for _ in range(depth):
            indices = roots + node
            nodes[indices] = min_values
            min_values = np.minimum(min_values, nodes[indices ^ 1])
            node >>= 1
        nodes[roots + 1] = min_values

    roots = np.arange(num_pieces) * 2 * width
    while len(roots := roots[nodes[roots + 1] >> depth != NO_TOKEN]):
        best = nodes[roots + 1].astype(np.int64)
        merged_ids, positions = best >> depth, roots // 2 + (best & (width - 1))
        removed_pos = next_pos[positions]
        left_pos = prev_pos[positions]
        right_pos = next_pos[removed_pos]
        tokens[positions], tokens[removed_pos] = merged_ids, NO_TOKEN
        next_pos[positions], prev_pos[right_pos] = right_pos, positions
        update_trees(roots, removed_pos, NO_TOKEN)
        update_trees(
            roots, positions, lookup_ranks(pair_key(merged_ids, tokens[right_pos]))
        )
        update_trees(
            roots, left_pos, lookup_ranks(pair_key(tokens[left_pos], merged_ids))
        )
