"""Compile byte-level regular expressions into the transition table of a single minimal DFA."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

_ALL_BYTES = frozenset(range(256))
_CATEGORIES = {"DIGIT": rb"\d", "SPACE": rb"\s", "WORD": rb"\w"}
_LANE_BYTES = 256

# Counted repetition across many rules causes state explosion. This caps the size of the DFA
# sent to each task.
MAX_STATES = 50_000


@dataclass(frozen=True)
class Automaton:
    """A deterministic finite automaton (DFA) over byte equivalence classes, with start state 0."""

    classes: np.ndarray  # byte -> equivalence class
    transitions: np.ndarray  # state, class -> next state
    accepts: np.ndarray  # state, pattern -> whether the state accepts the pattern

    def run(
        self, data: np.ndarray, restarts: Sequence[int] | np.ndarray = ()
    ) -> np.ndarray:
        """Return the state after each byte, resetting the DFA before each position in ``restarts``.

        The input is split into vector lanes that run speculatively from the start state. Each lane
        is then recomputed from the previous lane's final state until the two runs converge.
        """
        num_lanes = -(-len(data) // _LANE_BYTES)
        symbols = np.resize(
            self.classes.astype(np.uint16).take(data), num_lanes * _LANE_BYTES
        )
        # Each class has a restart variant that always takes the start state's transition.
        restart_transitions = np.broadcast_to(
            self.transitions[0], self.transitions.shape
        )
        symbols[np.asarray(restarts, np.int64)] += restart_transitions.shape[1]
        table = np.hstack([self.transitions, restart_transitions]).ravel()
        width = 2 * restart_transitions.shape[1]
        states_by_step = np.empty((_LANE_BYTES, num_lanes), np.int32)
        lane_states = np.zeros(num_lanes, np.int32)
        for step, lane_symbols in enumerate(symbols.reshape(num_lanes, _LANE_BYTES).T):
            lane_states = states_by_step[step] = table.take(
                lane_states * width + lane_symbols
            )
        states = states_by_step.T.ravel()[: len(data)]

        positions = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(positions):
            corrected_states = table.take(
                states[positions - 1] * width + symbols[positions]
            )
            changed = corrected_states != states[positions]
            states[positions] = corrected_states
            positions = positions[changed & (positions + 1 < len(data))] + 1
        return states


def compile_patterns(patterns: Sequence[str], find_starts: bool = False) -> Automaton:
    """Compile all patterns into one DFA using subset construction and minimisation.

    By default, matches are anchored at the first byte. With ``find_starts``, the DFA expects
    reversed input and accepts a pattern at every byte where a match of that pattern starts.

    Patterns use Python's syntax, without anchors, lookarounds, backreferences or lazy quantifiers.
    """
    nfa = _NFA(backwards=find_starts)
    accept_states = []
    for pattern in patterns:
        tree = syntax.parse(pattern.encode())
        accept_states.append(nfa.add(tree, nfa.fork(0), tree.state.flags))
    if find_starts:
        nfa.steps[0].append((_ALL_BYTES, 0))
    return _minimise(_determinise(nfa, accept_states))


class _NFA:
    """A nondeterministic finite automaton (NFA), built with Thompson's construction."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.steps: list[list[tuple[frozenset[int], int]]] = [[]]
        self.free_moves: list[list[int]] = [[]]

    def fork(self, *sources: int) -> int:
        """Add and return a state with an epsilon transition from each source state."""
        self.steps.append([])
        self.free_moves.append([])
        for source in sources:
            self.free_moves[source].append(len(self.steps) - 1)
        return len(self.steps) - 1

    def add(self, tree: Iterable, state: int, flags: int) -> int:
        """Add a parsed pattern starting at ``state`` and return its accepting state."""
        for opcode, operand in reversed(list(tree)) if self.backwards else tree:
            if opcode is syntax.SUBPATTERN:
                _, flags_on, flags_off, subpattern = operand
                state = self.add(subpattern, state, (flags | flags_on) & ~flags_off)
            elif opcode is syntax.BRANCH:
                state = self.fork(
                    *[
                        self.add(branch, self.fork(state), flags)
                        for branch in operand[1]
                    ]
                )
            elif opcode is syntax.MAX_REPEAT:
                state = self._add_repeat(*operand, state, flags)
            else:
                source, state = state, self.fork()
                self.steps[source].append((_byte_set(opcode, operand, flags), state))
        return state

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of ``states``."""
        reachable = set(states)
        stack = list(reachable)
        while stack:
            new_states = set(self.free_moves[stack.pop()]) - reachable
            reachable |= new_states
            stack += new_states
        return frozenset(reachable)

    def _add_repeat(
        self,
        min_count: int,
        max_count: int,
        subpattern: Iterable,
        state: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            state = self.add(subpattern, state, flags)
        if max_count == syntax.MAXREPEAT:
            loop_state = self.fork(state)
            self.free_moves[self.add(subpattern, loop_state, flags)].append(loop_state)
            return self.fork(loop_state)
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self.add(subpattern, exit_states[-1], flags))
        return self.fork(*exit_states)


def _byte_set(opcode, operand, flags: int) -> frozenset[int]:
    """Return the bytes matched by a parsed character or character class."""
    if opcode is syntax.ANY:
        return _ALL_BYTES if flags & re.DOTALL else _ALL_BYTES - {ord("\n")}
    if opcode is syntax.NOT_LITERAL:
        return _ALL_BYTES - _byte_set(syntax.LITERAL, operand, flags)
    if opcode is syntax.IN:
        if operand[0][0] is syntax.NEGATE:
            return _ALL_BYTES - _byte_set(opcode, operand[1:], flags)
        return frozenset().union(*(_byte_set(*member, flags) for member in operand))
    if opcode is syntax.CATEGORY:
        pattern = _CATEGORIES[operand.name.rpartition("_")[2]]
        members = frozenset(b"".join(re.findall(pattern, bytes(range(256)))))
        return _ALL_BYTES - members if "NOT" in operand.name else members
    if opcode in (syntax.LITERAL, syntax.RANGE):
        first, last = operand if opcode is syntax.RANGE else (operand, operand)
        members = bytes(range(first, last + 1))
        return frozenset(
            members + members.swapcase() if flags & re.IGNORECASE else members
        )
    raise ValueError(f"An automaton cannot match {opcode}")


def _determinise(nfa: _NFA, accept_states: list[int]) -> Automaton:
    """Convert an NFA to a DFA by subset construction: each DFA state is a set of NFA states."""
    byte_sets = list({members for edges in nfa.steps for members, _ in edges})
    membership = [[byte in members for members in byte_sets] for byte in range(256)]
    classes = np.unique(membership, axis=0, return_inverse=True)[1]
    classes_by_byte_set = {
        members: set(classes[list(members)].tolist()) for members in byte_sets
    }

    subsets = [nfa.closure([0])]
    state_by_targets, transitions = {}, []
    for subset in subsets:
        targets_by_class = [set() for _ in range(classes.max() + 1)]
        for members, target in (edge for state in subset for edge in nfa.steps[state]):
            for byte_class in classes_by_byte_set[members]:
                targets_by_class[byte_class].add(target)
        transitions.append([])
        for targets in map(frozenset, targets_by_class):
            if targets not in state_by_targets:
                state_by_targets[targets] = len(subsets)
                subsets.append(nfa.closure(targets))
            transitions[-1].append(state_by_targets[targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states; count fewer repeats"
            )
    accepts = np.array(
        [[state in subset for state in accept_states] for subset in subsets]
    )
    return Automaton(classes.astype(np.uint8), np.array(transitions, np.int32), accepts)


def _minimise(dfa: Automaton) -> Automaton:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""
    blocks = _factorise_rows(dfa.accepts)
    while True:
        refined_blocks = _factorise_rows(
            np.column_stack([blocks, blocks[dfa.transitions]])
        )
        if refined_blocks.max() == blocks.max():
            break
        blocks = refined_blocks
    representatives = np.unique(blocks, return_index=True)[1]
    transitions = blocks[dfa.transitions[representatives]]
    return Automaton(dfa.classes, transitions, dfa.accepts[representatives])


def _factorise_rows(rows: np.ndarray) -> np.ndarray:
    """Assign equal rows the same ID, in order of first appearance so the start state stays 0."""
    row_ids: dict[bytes, int] = {}
    return np.array(
        [row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows], np.int32
    )
