"""Fuzzy term matching by intersecting each word's Levenshtein automaton with a trie of terms.

An automaton's state is one bitmask per edit count: bit i is set if the letters consumed so far are within that many
edits of the word's first i letters. Words traverse the trie in batches, and a branch is pruned when no state is active.
"""

from collections.abc import Sequence

import numpy as np

from patronage.llm.arrays import code_points, concat_ranges

# A term's length plus its allowed edits must fit in a state bitmask.
MAX_TERM_LETTERS, MAX_EDITS = 56, 4
MAX_STEPS_PER_BATCH = 1 << 17


class TermTrie:
    """A trie of distinct terms, each with its own maximum edit distance. Nodes are numbered in breadth-first order."""

    def __init__(self, terms: Sequence[str], tolerances: Sequence[int]):
        if (
            any(len(term) > MAX_TERM_LETTERS for term in terms)
            or max(tolerances, default=0) > MAX_EDITS
        ):
            raise ValueError(
                f"Terms have at most {MAX_TERM_LETTERS} letters and tolerate at most {MAX_EDITS} edits."
            )
        prefixes = {"", *(term[:end] for term in terms for end in range(len(term) + 1))}
        prefix_to_node = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        self.alphabet = np.unique(code_points("".join(terms)))
        self.letter = np.searchsorted(
            self.alphabet, [ord(prefix[-1:] or "\0") for prefix in prefix_to_node]
        )
        parents = np.array(
            [prefix_to_node[prefix[:-1]] for prefix in prefix_to_node if prefix],
            np.int64,
        )
        self.children = np.bincount(parents, minlength=len(prefix_to_node))
        self.first_child = np.cumsum(self.children) - self.children + 1
        self.widest_level = np.bincount([len(prefix) for prefix in prefix_to_node])[
            : max(tolerances, default=0) + 2
        ].max()

        self.tolerances = np.array([*tolerances, -1])
        self.longest_match = max(
            (len(term) + edits for term, edits in zip(terms, tolerances)), default=0
        )
        self.term = np.full(len(prefix_to_node), -1)
        self.edits_below = np.zeros(len(prefix_to_node), np.int64)
        for term_id, (term, edits) in enumerate(zip(terms, tolerances, strict=True)):
            path = [prefix_to_node[term[:end]] for end in range(len(term) + 1)]
            self.term[path[-1]] = term_id
            self.edits_below[path] = np.maximum(self.edits_below[path], edits)

    def match(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (-1 if none matches) and edit distance. Ties go to the lowest index."""
        matched_terms = np.full(len(words), -1)
        edits = np.zeros(len(words), np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        candidates = np.flatnonzero(lengths <= self.longest_match)
        batch_size = MAX_STEPS_PER_BATCH // self.widest_level + 1
        for start in range(0, len(candidates) if len(self.alphabet) else 0, batch_size):
            batch = candidates[start : start + batch_size]
            word_ids, term_ids, distances = self._intersect(
                [words[i] for i in batch.tolist()], lengths[batch]
            )
            order = np.lexsort((term_ids, distances, word_ids))
            best = order[np.unique(word_ids[order], return_index=True)[1]]
            matched_terms[batch[word_ids[best]]], edits[batch[word_ids[best]]] = (
                term_ids[best],
                distances[best],
            )
        return matched_terms, edits

    def _intersect(self, words: list[str], lengths: np.ndarray) -> np.ndarray:
        """Return all accepted matches as three rows: word index, term index and edit distance."""
        position_masks = self._letter_places(words, lengths)
        word_ids, nodes = np.arange(len(words)), np.zeros(len(words), np.int64)
        states = [
            np.full(len(words), (2 << edits) - 1)
            for edits in range(self.edits_below[0] + 1)
        ]
        matches = []
        while len(word_ids):
            parent_indices = np.repeat(np.arange(len(word_ids)), self.children[nodes])
            word_ids, nodes = word_ids[parent_indices], concat_ranges(
                self.first_child[nodes], self.children[nodes]
            )
            match_mask = position_masks[word_ids, self.letter[nodes]]
            prev_states = [state[parent_indices] for state in states]
            states = [prev_states[0] << 1 & match_mask]
            for same_edits, fewer_edits in zip(prev_states[1:], prev_states):
                # Transitions: match, deletion (letter missing from the word), substitution, or insertion (extra letter).
                states.append(
                    same_edits << 1 & match_mask
                    | fewer_edits
                    | (fewer_edits | states[-1]) << 1
                )
            active = np.flatnonzero(
                np.choose(self.edits_below[nodes], states)
                & (2 << lengths[word_ids]) - 1
            )
            word_ids, nodes, states = (
                word_ids[active],
                nodes[active],
                [state[active] for state in states],
            )
            edits = len(states) - sum(
                state >> lengths[word_ids] & 1 for state in states
            )
            is_accepted = edits <= self.tolerances[self.term[nodes]]
            matches.append(
                np.array(
                    [
                        word_ids[is_accepted],
                        self.term[nodes[is_accepted]],
                        edits[is_accepted],
                    ]
                )
            )
        return np.hstack(matches)

    def _letter_places(self, words: list[str], lengths: np.ndarray) -> np.ndarray:
        """Return, for each word and alphabet letter, a bitmask of the 1-based positions where the letter occurs."""
        characters = code_points("".join(words))
        letter_ids = np.searchsorted(self.alphabet, characters)
        in_alphabet = self.alphabet.take(letter_ids, mode="clip") == characters
        flat_indices = (
            np.repeat(np.arange(len(words)) * len(self.alphabet), lengths) + letter_ids
        )
        position_masks = np.zeros(len(words) * len(self.alphabet), np.int64)
        np.add.at(
            position_masks,
            flat_indices[in_alphabet],
            1 << concat_ranges(np.ones_like(lengths), lengths)[in_alphabet],
        )
        return position_masks.reshape(len(words), -1)
