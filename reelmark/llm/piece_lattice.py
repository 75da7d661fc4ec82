"""Optimal subword segmentation using single-pass Viterbi decoding driven by an Aho-Corasick automaton."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from math import inf

_PAIR_CACHE_SIZE = 500_000
_RESUMED_CHARACTERS = 32
# SentencePiece scores an out-of-vocabulary character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


class PieceLattice:
    """Segments words into vocabulary pieces according to their ``scores``.

    Unigram scores are log probabilities, so the path with the highest sum is chosen. BPE scores
    (``is_bpe``) only define merge priority, and summing them would give segmentations that no model was
    trained on. Instead, a transition scores 0 if BPE merging would reproduce its piece and the previous one,
    and negative infinity otherwise. Exactly one path has a finite score: the BPE segmentation.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        is_bpe: bool,
        encode_piece: Callable[[str], bytes],
    ):
        self._scores = scores
        self._merged = is_bpe
        self._code = encode_piece
        self._unknown_gain = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        # Transition cache: piece -> previous piece -> whether the pair is allowed.
        self._may_follow: dict[str, dict[str, bool]] = {piece: {} for piece in scores}
        self._pairs_tried = 0
        edges = {
            piece: (
                piece,
                encode_piece(piece),
                -len(piece),
                0.0 if is_bpe else score,
                self._may_follow[piece],
            )
            for piece, score in scores.items()
        }
        self._moves, self._failures, self._outputs = _build_automaton(edges)

    def best_paths(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each word with its concatenated piece ids. Out-of-vocabulary characters are encoded individually.

        Words are processed in sorted order, reusing the trellis for the prefix shared with the previous word.
        """
        transitions = self._moves
        failure_links = self._failures
        outputs = self._outputs
        # One node per position: (automaton state, best score, last piece, its packed ids, backpointer).
        trellis, prefix = [(0, 0.0, "", b"", None)], ""
        for word in sorted(words):
            while not word.startswith(prefix):
                prefix = prefix[:-1]
            del trellis[len(prefix) + 1 :]
            state = trellis[-1][0]
            for char in word[len(prefix) :]:
                while state and char not in transitions[state]:
                    state = failure_links[state]
                state = transitions[state].get(char, 0)
                best_score = -inf
                offset = 0
                output = outputs[state]
                while output:
                    piece, packed_ids, offset, piece_score, pair_cache, output = output
                    prev_node = trellis[offset]
                    if (score := prev_node[1] + piece_score) > best_score:
                        allowed = pair_cache.get(prev_node[2])
                        if allowed or (
                            allowed is None and self._try_pair(prev_node[2], piece)
                        ):
                            best_score = score
                            node = (state, score, piece, packed_ids, prev_node)
                if (
                    offset != -1
                    and (score := trellis[-1][1] + self._unknown_gain) > best_score
                ):
                    node = state, score, "", self._code(char), trellis[-1]
                trellis.append(node)
            prefix = word[:_RESUMED_CHARACTERS]
            node = trellis[-1]
            path_ids = []
            while node:
                path_ids.append(node[3])
                node = node[4]
            yield word, b"".join(path_ids[::-1])

    def _try_pair(self, prev_piece: str, piece: str) -> bool:
        self._pairs_tried += 1
        if self._pairs_tried % _PAIR_CACHE_SIZE == 0:
            for pair_cache in self._may_follow.values():
                pair_cache.clear()
        allowed = not self._merged or self._merge(prev_piece + piece) == (
            [prev_piece, piece] if prev_piece else [piece]
        )
        self._may_follow[piece][prev_piece] = allowed
        return allowed

    def _merge(self, text: str) -> list[str]:
        symbols, get_score = list(text), self._scores.get
        scores = [get_score(left + right, -inf) for left, right in pairwise(text)]
        while scores and (best_score := max(scores)) > -inf:
            index = scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del scores[index]
            if index:
                scores[index - 1] = get_score(symbols[index - 1] + symbols[index], -inf)
            if index < len(scores):
                scores[index] = get_score(symbols[index] + symbols[index + 1], -inf)
        return symbols


def _build_automaton(
    edges: Mapping[str, tuple],
) -> tuple[list[dict[str, int]], list[int], list[tuple | None]]:
    """Build the Aho-Corasick transitions, failure links and outputs, indexed by state.

    A state's output is the lattice edge of the longest piece ending there, with an output link appended
    that points to the next shorter piece ending at the same position.
    """
    transitions, terminal_pieces = [{}], {}
    for piece in edges:
        state = 0
        for char in piece:
            state = transitions[state].setdefault(char, len(transitions))
            if state == len(transitions):
                transitions.append({})
        terminal_pieces[state] = piece

    failure_links = [0] * len(transitions)
    outputs = [None] * len(transitions)
    queue = deque(transitions[0].values())
    while queue:
        state = queue.popleft()
        piece = terminal_pieces.get(state)
        output_link = outputs[failure_links[state]]
        outputs[state] = (*edges[piece], output_link) if piece else output_link
        for char, child in transitions[state].items():
            fallback = failure_links[state]
            while fallback and char not in transitions[fallback]:
                fallback = failure_links[fallback]
            failure_links[child] = transitions[fallback].get(char, 0)
            queue.append(child)
    return transitions, failure_links, outputs
