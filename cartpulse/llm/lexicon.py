"""A word lexicon as a minimal acyclic transducer in one memory-mapped file.

Words that end alike share their last states. Each edge carries how many words come before those
behind it, so walking along a word adds up to its rank, under which its token ids are stored.
"""

from __future__ import annotations

import mmap
import struct
from collections.abc import Sequence
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa

from cartpulse.llm.wordhash import text_bytes


def shared_states(words: list[bytes]) -> list[tuple[bool, tuple[tuple[int, int], ...]]]:
    """Minimal automaton of sorted distinct words: states as (accepts, edges (byte, state)); the last state is the start."""
    known: dict[tuple, int] = {}
    states: list[tuple] = []
    path: list[list] = [[False, []]]  # states of the current word, still open to further edges

    def close(depth: int) -> None:
        """Finish all states below ``depth``, each as an equal one that is known or as a new one."""
        while len(path) > depth + 1:
            accepts, edges = path.pop()
            state = (accepts, tuple(edges))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            path[-1][1][-1] = (path[-1][1][-1][0], known[state])

    last = b""
    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        close(common)
        for byte in word[common:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))
    return states


def write_lexicon(entries: dict[str, Sequence[int]], path: Path) -> None:
    """Compile words and their token ids into ``path``."""
    ordered = sorted((word.encode(), ids) for word, ids in entries.items())
    states = shared_states([word for word, _ in ordered])
    below: list[int] = []  # words accepted from each state; edges lead to earlier states
    labels, targets, before, first, accepts = bytearray(), [], [], [0], []
    for final, edges in states:
        n = int(final)
        for byte, state in edges:
            labels.append(byte)
            targets.append(state)
            before.append(n)
            n += below[state]
        below.append(n)
        accepts.append(int(final))
        first.append(len(labels))
    ids = [i for _, word_ids in ordered for i in word_ids]
    starts = [0, *accumulate(len(word_ids) for _, word_ids in ordered)]
    numbers = [targets, before, first, accepts, starts, ids]
    labels += bytes(-len(labels) % 4)
    header = struct.pack("7i", len(labels), *map(len, numbers))
    path.write_bytes(header + bytes(labels) + b"".join(struct.pack(f"{len(x)}i", *x) for x in numbers))


class Lexicon:
    """Reads a compiled lexicon; ``entries`` has the token ids of each rank, in pages that processes on one machine share."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        n_labels, *sizes = struct.unpack_from("7i", self.map)
        at, sections = 28 + n_labels, []
        for size in sizes:
            sections.append(np.frombuffer(self.map, np.int32, size, at))
            at += 4 * size
        self.targets, self.before, first, self.accepts, starts, ids = sections
        self.entries = pa.ListArray.from_arrays(pa.array(starts), pa.array(ids))
        labels = np.frombuffer(self.map, np.uint8, len(self.targets), 28)
        # Edges are in the order of their states and, within a state, of their labels.
        self.edges = np.repeat(np.arange(len(self.accepts)) << 8, np.diff(first)) | labels

    def ranks(self, words: pa.Array) -> np.ndarray:
        """The rank of every word, or -1 if it isn't in the lexicon. All words move on by a byte at once."""
        data, starts = text_bytes(words)
        found, word = np.full(len(words), -1), np.arange(len(words))
        state, rank, place = np.full(len(words), len(self.accepts) - 1), np.zeros(len(words), np.int64), starts[:-1]
        while len(word):
            ended = place == starts[word + 1]
            accepted = ended & (self.accepts[state] == 1)
            found[word[accepted]] = rank[accepted]
            word, state, rank, place = (x[~ended] for x in (word, state, rank, place))
            label = state << 8 | data[place]
            edge = np.searchsorted(self.edges, label)
            there = np.append(self.edges, -1)[edge] == label
            word, edge, rank, place = (x[there] for x in (word, edge, rank, place))
            state, rank, place = self.targets[edge].astype(np.int64), rank + self.before[edge], place + 1
        return found

    def find(self, word: str) -> tuple[int, ...] | None:
        """The token ids of a word, or None if it isn't in the lexicon."""
        rank = self.ranks(pa.array([word]))[0]
        return tuple(self.entries[rank].as_py()) if rank >= 0 else None
