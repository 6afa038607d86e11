"""A suffix automaton (Blumer et al., 1985), packed for vectorized substring matching with NumPy.

The transition table is a single array. A state is an offset into it, and the root is 0. The entry at ``state + byte``
holds ``target << 8 | byte`` if that transition exists. Byte 0 marks unused entries and must not occur in any text.
"""

import numpy as np

# Limit the text length so that every target offset fits in the 23 bits available in a table entry.
MAX_TEXT_BYTES = 1 << 20


def build_automaton(text: bytes) -> np.ndarray:
    """Build the packed automaton that accepts exactly the substrings of ``text``."""
    transitions = _build_transitions(text)
    offsets = _assign_state_offsets(transitions)
    table = np.zeros(max(offsets) + 256, np.int32)
    slots = [offset + byte for offset, row in zip(offsets, transitions) for byte in row]
    table[slots] = [
        offsets[target] << 8 | byte
        for row in transitions
        for byte, target in row.items()
    ]
    return table


def count_phrases(table: np.ndarray, bytes_by_position: list[np.ndarray]) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse of each input. An unknown byte counts as its own phrase.

    ``bytes_by_position[i]`` holds byte ``i`` of every input that is long enough, ordered by descending input length.
    """
    root_transitions = np.where(
        table[:256] & 255 == np.arange(256), table[:256] >> 8, 0
    ).astype(np.int32)
    state = root_transitions[bytes_by_position[0]]
    phrase_counts = np.ones(len(bytes_by_position[0]), np.int32)
    for byte in bytes_by_position[1:]:
        state = state[: len(byte)]
        entry = table.take(state + byte)
        is_new_phrase = (entry.astype(np.uint8) != byte) | (state == 0)
        phrase_counts[: len(byte)] += is_new_phrase
        state = np.where(is_new_phrase, root_transitions.take(byte), entry >> 8)
    return phrase_counts


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_link[state]
    return transitions


def _assign_state_offsets(transitions: list[dict[int, int]]) -> list[int]:
    """Assign increasing offsets to the states so that no two transitions collide in the table."""
    offsets, offset, occupied_mask = [], 0, 0
    for row in transitions:
        required_mask = sum(1 << byte for byte in row)
        while occupied_mask & required_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        offsets.append(offset)
        offset = offset + 1
        occupied_mask = (occupied_mask | required_mask) >> 1
    return offsets
