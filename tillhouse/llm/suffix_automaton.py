"""Suffix automaton construction and matching statistics for word sequences.

See Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985.
"""

from __future__ import annotations

from collections.abc import Iterable

# For each state: its transitions, its suffix link, and the length of the longest sequence that leads to it.
# Built-in types only, so that an automaton can be broadcast to executors that lack this module.
Automaton = tuple[list[dict[bytes, int]], list[int], list[int]]


def build_automaton(words: Iterable[bytes]) -> Automaton:
    """Build an automaton that recognizes all contiguous subsequences of ``words``, with up to two states per word."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for word in words:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = suffix_links[state]
    return transitions, suffix_links, lengths


def matching_statistics(automaton: Automaton, words: Iterable[bytes]) -> list[int]:
    """Return the length of the longest match in ``automaton`` ending at each position in ``words``."""
    transitions, suffix_links, lengths = automaton
    state, match_length, match_lengths = 0, 0, []
    for word in words:
        while state and word not in transitions[state]:
            state = suffix_links[state]
            match_length = lengths[state]
        state = transitions[state].get(word, 0)
        match_length = match_length + 1 if state else 0
        match_lengths.append(match_length)
    return match_lengths
