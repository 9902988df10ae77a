"""Fuzzy-match words against an entire lexicon using a single Levenshtein automaton.

Each NFA state pairs a position in a term with the number of edits used to reach it. Intersecting
the NFA with a trie of all terms turns positions into trie nodes, so common prefixes share work.
DFA states are built lazily by subset construction as input words reach them. Their transitions
are cached in a table, which is used to advance all words in a batch at once.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np

from quotemill.llm.support.text import Words

NO_TERM = -1
# The transition table is reset before the next batch once it exceeds this many states.
MAX_STATES = 60_000

_ROOT, _DEAD, _START = 0, 0, 1


class LexiconAutomaton:
    """Accepts words within a given edit distance of a term. ``max_edits`` sets the limit per term."""

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        alphabet = sorted({*"".join(terms)})
        self._letter_of = np.zeros(sys.maxunicode + 1, np.int32)
        self._letter_of[[*map(ord, alphabet)]] = np.arange(1, len(alphabet) + 1)
        self._letters = len(alphabet) + 1
        self._max_edits = max_edits

        self._children: list[dict[int, int]] = [{}]
        self._allowance = [max(max_edits, default=0)]
        self._term_at: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            self._term_at[self._insert(term, max_edits[term_id])] = term_id
        self._reset()

    def _insert(self, term: str, max_edits: int) -> int:
        """Insert a term into the trie. A node's edit budget is the maximum over its subtree's terms."""
        node = _ROOT
        for letter in self._letter_of[[*map(ord, term)]].tolist():
            node = self._children[node].setdefault(letter, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._allowance.append(0)
            self._allowance[node] = max(self._allowance[node], max_edits)
        return node

    def _reset(self) -> None:
        self._states: list[tuple[tuple[int, ...], bytes]] = []
        self._numbers: dict[tuple[tuple[int, ...], bytes], int] = {}
        self._moves = np.full((2, self._letters), -1, np.int32)
        self._accepts = np.zeros((2, 2), np.int32)
        self._number([])
        self._number([(_ROOT, 0)])

    def _number(self, nfa_states: list[tuple[int, int]]) -> int:
        """Get or create the DFA state id for the epsilon closure (deletions) of ``(node, edits)`` pairs."""
        min_edits: dict[int, int] = {}
        while nfa_states:
            node, edits = nfa_states.pop()
            if edits <= self._allowance[node] and edits < min_edits.get(
                node, sys.maxsize
            ):
                min_edits[node] = edits
                if edits < self._allowance[node]:
                    nfa_states += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        nodes = tuple(sorted(min_edits))
        state = nodes, bytes(map(min_edits.get, nodes))
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._moves):
                self._moves = np.vstack([self._moves, np.full_like(self._moves, -1)])
                self._accepts = np.vstack([self._accepts, self._accepts])
            candidates = (
                (min_edits[node], self._term_at[node])
                for node in nodes
                if node in self._term_at
            )
            matches = (
                (edits, term_id)
                for edits, term_id in candidates
                if edits <= self._max_edits[term_id]
            )
            self._accepts[state_id] = min(matches, default=(0, NO_TERM))
        return state_id

    def _step(self, state_id: int, letter: int) -> int:
        """Return the next state after consuming a letter as a match, insertion or substitution."""
        nfa_states = []
        for node, edits in zip(*self._states[state_id], strict=True):
            children = self._children[node]
            if letter in children:
                nfa_states.append((children[letter], edits))
            if edits < self._allowance[node]:
                nfa_states += [
                    (next_node, edits + 1) for next_node in (node, *children.values())
                ]
        return self._number(nfa_states)

    def match(
        self, code_points: np.ndarray, words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term id (or ``NO_TERM``) and edit distance. Ties go to the lowest id."""
        if len(self._states) > MAX_STATES:
            self._reset()
        states = np.full(len(words.starts), _START)
        active = np.arange(len(states))
        positions = words.starts
        while len(active):
            transitions = (
                states[active] * self._letters + self._letter_of[code_points[positions]]
            )
            for transition in np.unique(
                transitions[self._moves.take(transitions) < 0]
            ).tolist():
                next_state = self._step(*divmod(transition, self._letters))
                self._moves.flat[transition] = next_state
            states[active] = next_states = self._moves.take(transitions)
            still_active = (next_states != _DEAD) & (positions + 1 < words.ends[active])
            active = active[still_active]
            positions = positions[still_active] + 1
        edits, term_ids = self._accepts[states].T
        return term_ids, edits
