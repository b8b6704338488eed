"""Exact edit distance between a pattern and its best-matching substring of a text."""

from collections import defaultdict


def lower_bound_exceeds(pattern: str, text: str, max_edits: int) -> bool:
    """Return whether a cheap lower bound on ``substring_distance`` exceeds ``max_edits``.

    The pattern is greedily split into the shortest segments that do not occur in the text. Each
    requires at least one edit, so a true match is never rejected (Ehrenfeucht and Haussler, 1988).
    """
    if pattern in text:
        return False
    start = min_edits = 0
    for end in range(1, len(pattern) + 1):
        if pattern[start:end] not in text:
            start, min_edits = end, min_edits + 1
            if min_edits > max_edits:
                return True
    return False


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    Each column of the dynamic programming matrix is encoded as two bit vectors holding its positive
    and negative vertical deltas (Myers, "A Fast Bit-Vector Algorithm for Approximate String
    Matching Based on Dynamic Programming", 1999).
    """
    if pattern in text:
        return 0
    char_masks: defaultdict[str, int] = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    last_row_mask = 1 << len(pattern) - 1
    full_mask = vert_pos = 2 * last_row_mask - 1
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for char in text:
        matches = char_masks[char] | vert_neg
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return min_distance
