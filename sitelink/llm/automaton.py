"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

Patterns may use ASCII literals and character classes, groups, alternation, greedy quantifiers and the `i` flag.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# The input is split into lanes of this many bytes, which are scanned in lockstep.
LANE_BYTES = 256


class Automaton(NamedTuple):
    """A DFA with start state 0. Bit i of `accepts[state]` is set if the state accepts pattern i."""

    transitions: np.ndarray
    accepts: np.ndarray

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        All lanes start speculatively in state 0. If the previous lane ends in a different state, the lane is
        rescanned until it converges with its earlier scan, which usually takes a few bytes.
        """
        flat_transitions = self.transitions.ravel() * 256
        lanes = np.ascontiguousarray(
            np.pad(data, (0, -len(data) % LANE_BYTES)).reshape(-1, LANE_BYTES).T
        )
        lane_states = np.empty(lanes.shape, np.int32)
        state = start_states = np.zeros(lanes.shape[1], np.int32)
        for column, column_states in zip(lanes, lane_states):
            state = flat_transitions.take(
                state + column, out=column_states, mode="clip"
            )
        while len(
            stale := np.flatnonzero(start_states[1:] != lane_states[-1, :-1]) + 1
        ):
            state = start_states[stale] = lane_states[-1, stale - 1]
            for column, column_states in zip(lanes, lane_states):
                state = flat_transitions[state + column[stale]]
                changed = state != column_states[stale]
                stale, state = stale[changed], state[changed]
                if not len(stale):
                    break
                column_states[stale] = state
        return lane_states.T.ravel()[: len(data)] >> 8


def compile_automaton(patterns: Sequence[str], find_starts: bool = False) -> Automaton:
    """Compile a DFA that accepts full matches of the patterns.

    With `find_starts`, the DFA instead reads the text backwards and accepts at the start of each match.
    """
    nfa = _NFA(backwards=find_starts)
    final_states = [
        nfa.add(_parser.parse(pattern.encode("ascii")), nfa.after(0))
        for pattern in patterns
    ]
    if find_starts:
        nfa.moves[0].append((frozenset(range(256)), 0))
    start = nfa.closure([0])
    if start.intersection(final_states):
        raise ValueError("a pattern must not match the empty text")

    labels = {label for edges in nfa.moves.values() for label, _ in edges}
    membership = [[byte in label for label in labels] for byte in range(256)]
    _, representatives, byte_class = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )

    subsets = [start]
    state_ids = {start: 0}
    table = []
    for subset in subsets:
        edges = [edge for state in subset for edge in nfa.moves[state]]
        targets = [
            nfa.closure(dst for label, dst in edges if byte in label)
            for byte in representatives.tolist()
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        table.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << i for i, final in enumerate(final_states) if final in subset)
        for subset in subsets
    ]
    table, accepts = _minimise_dfa(
        np.array(table), np.array(accepts, np.min_scalar_type(max(accepts)))
    )
    return Automaton(np.ascontiguousarray(table[:, byte_class], np.int32), accepts)


def _minimise_dfa(
    table: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""
    classes = np.unique(accepts, return_inverse=True)[1]
    n_classes = 0
    while classes.max() + 1 > n_classes:
        n_classes = classes.max() + 1
        class_ids: dict[bytes, int] = {}
        signatures = np.column_stack([classes, classes[table]])
        classes = np.array(
            [class_ids.setdefault(row.tobytes(), len(class_ids)) for row in signatures]
        )
    representatives = np.unique(classes, return_index=True)[1]
    return classes[table[representatives]], accepts[representatives]


class _NFA:
    """An NFA built from the standard library's regex syntax trees using Thompson's construction."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.free: list[list[int]] = [[]]
        self.moves: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)

    def after(self, *states: int) -> int:
        """Add and return a new state with an epsilon transition from each of `states`."""
        self.free.append([])
        for state in states:
            self.free[state].append(len(self.free) - 1)
        return len(self.free) - 1

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of `states`."""
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.free[state]
        return frozenset(visited)

    def add(
        self, tree: _parser.SubPattern, state: int, flags: int | None = None
    ) -> int:
        """Add a parsed pattern starting at `state` and return its end state."""
        flags = tree.state.flags if flags is None else flags
        for opcode, value in tree.data[:: -1 if self.backwards else 1]:
            match opcode.name:
                case "LITERAL" | "NOT_LITERAL" | "IN" | "ANY":
                    byte_pattern = _compiler.compile(
                        _parser.SubPattern(_parser.State(), [(opcode, value)]), flags
                    )
                    # Byte 255 never occurs in UTF-8, so it is reserved as a separator between texts.
                    label = frozenset(b"".join(byte_pattern.findall(bytes(range(255)))))
                    self.moves[state].append((label, state := self.after()))
                case "SUBPATTERN":
                    _, add_flags, del_flags, subpattern = value
                    state = self.add(
                        subpattern, state, (flags | add_flags) & ~del_flags
                    )
                case "BRANCH":
                    state = self.after(
                        *(
                            self.add(branch, self.after(state), flags)
                            for branch in value[1]
                        )
                    )
                case "MAX_REPEAT":
                    state = self._repeat(*value, state, flags)
                case _:
                    raise re.error(f"an automaton can't express {opcode.name}")
        return state

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        subpattern: _parser.SubPattern,
        state: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            state = self.add(subpattern, state, flags)
        if max_count == _parser.MAXREPEAT:
            loop = self.after(state)
            self.free[self.add(subpattern, self.after(loop), flags)].append(loop)
            return self.after(loop)
        end_states = [state]
        for _ in range(max_count - min_count):
            end_states.append(self.add(subpattern, self.after(end_states[-1]), flags))
        return self.after(*end_states)
