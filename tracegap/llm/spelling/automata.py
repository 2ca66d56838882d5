"""Minimal word acceptor and its composition with a one-edit transducer and itself."""

from collections.abc import Iterator, Sequence
from os.path import commonprefix

# Transducer states. Both copy letters; the transition from UNEDITED to EDITED substitutes or
# deletes one letter, and only EDITED is final. An insertion is a deletion from the other word, so
# each pair is accepted in one direction only.
UNEDITED, EDITED = 0, 1

# Composition state: (left acceptor state, transducer state, right acceptor state).
State = tuple[int, int, int]
# Accepted pair: (left word rank, right word rank, edit position).
Pair = tuple[int, int, int]


class Acceptor:
    """Minimal deterministic acceptor for multiple word lists, with one initial state per list.

    Built incrementally as in Daciuk, Mihov, Watson and Watson (2000): once no later word can reach
    a state, it is replaced by an equivalent registered state, if any. Each arc stores its target
    and the number of words it skips, so the sum along a path is the word's rank in its list.
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.is_final: list[bool] = []
        self._words: list[int] = []
        self._register: dict[tuple, int] = {}

    def add(self, words: Sequence[str]) -> int:
        """Add distinct words in ascending order and return the state that accepts exactly those."""
        # Unregistered states along the previous word, each stored as [is_final, *arcs].
        path, previous_word = [[False]], ""
        for word in words:
            self._close(path, previous_word, len(commonprefix((previous_word, word))))
            path += [[False] for _ in range(len(word) + 1 - len(path))]
            path[-1][0], previous_word = True, word
        self._close(path, previous_word, 0)
        return self._state(tuple(path[0]))

    def _close(self, path: list[list], word: str, prefix_len: int) -> None:
        for letter in reversed(word[prefix_len:]):
            target = self._state(tuple(path.pop()))
            path[-1].append((letter, target))

    def _state(self, signature: tuple) -> int:
        state = self._register.setdefault(signature, len(self.arcs))
        if state == len(self.arcs):
            arcs, word_count = {}, int(signature[0])
            for letter, target in signature[1:]:
                arcs[letter] = target, word_count
                word_count += self._words[target]
            self.arcs.append(arcs)
            self.is_final.append(signature[0])
            self._words.append(word_count)
        return state


class OneEditComposition:
    """Lazy composition of an acceptor, a one-edit transducer and the same acceptor.

    Accepted pairs are memoized per state. Words with a common suffix share states in a minimal
    acceptor, so they also share the cached results.
    """

    def __init__(self, acceptor: Acceptor) -> None:
        self._acceptor = acceptor
        self._accepted: dict[State, list[Pair]] = {}

    def pairs(self, initial_state: int) -> list[Pair]:
        """Return a pair for each accepted path that starts both acceptors in ``initial_state``."""
        accepted = self._accepted
        is_final = self._acceptor.is_final
        start = (initial_state, UNEDITED, initial_state)
        stack = [(start, None)]
        while stack:
            state, transitions = stack.pop()
            if transitions is not None:
                left, edit_state, right = state
                is_accepting = (
                    edit_state == EDITED and is_final[left] and is_final[right]
                )
                accepted[state] = [(0, 0, 0)] * is_accepting + [
                    (
                        left_rank + left_offset,
                        right_rank + right_offset,
                        edit_pos + (target[1] == UNEDITED),
                    )
                    for target, left_offset, right_offset in transitions
                    for left_rank, right_rank, edit_pos in accepted[target]
                ]
            elif state not in accepted:
                transitions = list(self._moves(*state))
                stack.append((state, transitions))
                stack += [
                    (target, None)
                    for target, _, _ in transitions
                    if target not in accepted
                ]
        return accepted[start]

    def _moves(
        self, left: int, edit_state: int, right: int
    ) -> Iterator[tuple[State, int, int]]:
        right_arcs = self._acceptor.arcs[right]
        for input_label, (next_left, left_offset) in self._acceptor.arcs[left].items():
            if input_label in right_arcs:
                next_right, right_offset = right_arcs[input_label]
                yield (next_left, edit_state, next_right), left_offset, right_offset
            if edit_state == UNEDITED:
                if self._may_agree(next_left, right):
                    yield (next_left, EDITED, right), left_offset, 0
                for output_label, (next_right, right_offset) in right_arcs.items():
                    if input_label < output_label and self._may_agree(
                        next_left, next_right
                    ):
                        yield (next_left, EDITED, next_right), left_offset, right_offset

    def _may_agree(self, left: int, right: int) -> bool:
        """Return whether both states are final or share an arc label, to prune dead ends."""
        arcs = self._acceptor.arcs
        is_final = self._acceptor.is_final
        return (
            is_final[left]
            and is_final[right]
            or not arcs[left].keys().isdisjoint(arcs[right])
        )
