"""One shard of a trigram model, stored as a trie of Elias-Fano sequences that is queried without deserialisation.

Based on Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (SIGIR 2017). Each level has two
sequences: pointers to each parent's children, and the children's word ids. To keep the latter monotonic, each id is
offset by the last value stored for the previous parent. A child is found by a successor search for that sum.

Probabilities are smoothed by interpolated absolute discounting and quantised to one byte on a logarithmic scale.

Rare words (those without a lexicon id) get trie-local ids from their positions in the trie's sorted list of hashes.
"""

import mmap
from collections.abc import Buffer
from dataclasses import dataclass, replace

import numpy as np

from grainbook.llm import elias_fano
from grainbook.llm.arrays import sizes_to_offsets, run_starts
from grainbook.llm.elias_fano import EliasFano

# A packed trigram is one integer, with its first word in the highest bits. A word without a lexicon id is encoded as
# the sentinel RARE, and its 64-bit hash is stored in a separate array.
WORD_BITS = 21
RARE = WORD_MASK = (1 << WORD_BITS) - 1
SHIFTS = (2 * WORD_BITS, WORD_BITS, 0)

# A code decodes to 10 ** (-LOG_STEP * code ** 2), so precision is highest near 1. The last code is reserved for 0.
LOG_STEP = 0.0002
_ONE, _ZERO = 0, 255
PROBABILITIES = np.append(10.0 ** (-LOG_STEP * np.arange(_ZERO) ** 2), 0.0)

# The values stored for (u, v, w), each mapped to its trie level and its default code for unseen n-grams: the
# discounted P(v | u), the backoff weight of the context (u, v), and the discounted P(w | u, v).
VALUE_FIELDS = {"bigram": (1, _ZERO), "weight": (1, _ONE), "trigram": (2, _ZERO)}

_SECTIONS = 2 * len(SHIFTS) + 2 + len(VALUE_FIELDS)
_NO_HASHES = np.empty(0, np.int64)
_TRIGRAM_BATCH_SIZE = 1 << 16


def unpack(packed: np.ndarray, rare_ids: np.ndarray | int) -> np.ndarray:
    """Unpack each trigram into a row of three ids, replacing ``RARE`` sentinels with ``rare_ids``."""
    ids = np.empty((len(packed), len(SHIFTS)), np.int32)
    for column, shift in zip(ids.T, SHIFTS):
        column[:] = packed >> shift & WORD_MASK
    ids[ids == RARE] = rare_ids
    return ids


def sort_keys(ids: np.ndarray) -> np.ndarray:
    """Return an integer sort key per row. If three ids would overflow it, the first two are replaced by their rank."""
    radix = int(ids.max(initial=0)) + 1
    prefix_keys = ids[:, 0].astype(np.int64) * radix + ids[:, 1]
    if radix > 1 << WORD_BITS:
        prefix_keys = np.unique(prefix_keys, return_inverse=True)[1]
    return prefix_keys * radix + ids[:, 2]


@dataclass(frozen=True)
class Trigrams:
    """Trigrams as rows of three word ``ids``. Ids from ``n_common`` upwards refer to the sorted hashes in ``rare``."""

    ids: np.ndarray
    n_common: int
    rare: np.ndarray

    @classmethod
    def unpacked(
        cls, packed: np.ndarray, hashes: np.ndarray, n_common: int
    ) -> "Trigrams":
        rare_hashes, ranks = np.unique(hashes, return_inverse=True)
        return cls(unpack(packed, n_common + ranks), n_common, rare_hashes)

    def packed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one packed integer per trigram, and one word hash per ``RARE`` sentinel."""
        is_rare = self.ids >= self.n_common
        first, second, third = np.where(is_rare, RARE, self.ids).T
        packed = (first.astype(np.int64) << WORD_BITS | second) << WORD_BITS | third
        return packed, self.rare[self.ids[is_rare] - self.n_common]

    def take(self, indices: np.ndarray) -> "Trigrams":
        return replace(self, ids=self.ids.take(indices, axis=0))

    def names(self, position: int) -> np.ndarray:
        """Return ids that are stable across tasks for the words at ``position``: the lexicon id, or else the hash."""
        global_ids = self.ids[:, position].astype(np.int64)
        rare_indices = np.flatnonzero(global_ids >= self.n_common)
        global_ids[rare_indices] = self.rare[global_ids[rare_indices] - self.n_common]
        return global_ids

    def distinct(self) -> tuple["Trigrams", np.ndarray, np.ndarray]:
        """Return the sorted distinct trigrams, the input's sort order, and each trigram's first index in that order."""
        keys = sort_keys(self.ids)
        order = np.argsort(keys)
        starts = np.flatnonzero(run_starts(keys[order]))
        return self.take(order[starts]), order, starts


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.rint(np.sqrt(np.log10(probabilities) / -LOG_STEP)), _ZERO - 1
    ).astype(np.uint8)


def build(
    trigrams: np.ndarray,
    counts: np.ndarray,
    word_counts: np.ndarray,
    discount: float,
    hashes: np.ndarray = _NO_HASHES,
) -> bytes:
    """Build a serialised trie from sorted, distinct, packed trigrams. ``word_counts`` is indexed by lexicon id.

    For each trigram, the input must include all others with the same two-word prefix, or with the same first word if
    that word is rare.
    """
    unpacked = Trigrams.unpacked(trigrams, hashes, len(word_counts))
    sections, parents, levels, is_node = (
        [],
        np.zeros(1, np.int64),
        [],
        np.zeros(len(trigrams), bool),
    )
    for column in unpacked.ids.T:
        is_node |= run_starts(column)
        nodes = np.flatnonzero(is_node)
        pointers = np.append(np.searchsorted(nodes, parents), len(nodes))
        words = column[nodes] + 1
        fanouts = np.diff(pointers)
        bases = sizes_to_offsets(words[pointers[1:-1] - 1])[: len(parents)]
        sections += [
            elias_fano.encode(pointers),
            elias_fano.encode(np.append(0, words + np.repeat(bases, fanouts))),
        ]
        levels.append(parents := nodes)

    unigram_starts, bigram_starts = levels[:2]
    first_words = unpacked.ids[unigram_starts, 0]
    unigram_counts = np.add.reduceat(counts, unigram_starts)
    is_rare = first_words >= unpacked.n_common
    unigram_counts[~is_rare] = word_counts[first_words[~is_rare]]
    sections += [
        np.append(unpacked.n_common, unpacked.rare).astype("<i8"),
        elias_fano.encode(sizes_to_offsets(unigram_counts * is_rare)),
    ]

    bigram_counts = np.add.reduceat(counts, bigram_starts)
    values = {
        "bigram": (bigram_counts - discount)
        / unigram_counts[unigram_starts.searchsorted(bigram_starts, "right") - 1],
        "weight": discount * fanouts / bigram_counts,
        "trigram": (counts - discount) / np.repeat(bigram_counts, fanouts),
    }
    # Append the default code for unseen n-grams, so that node index -1 (not found) resolves to it.
    sections += [
        np.append(_quantise(values[name]), np.uint8(default_code))
        for name, (_, default_code) in VALUE_FIELDS.items()
    ]
    return b"".join(
        [
            sizes_to_offsets([section.nbytes for section in sections]).astype("<i8"),
            *sections,
        ]
    )


class _Level:
    def __init__(self, pointers: np.ndarray, words: np.ndarray):
        self.pointers = EliasFano(pointers.view("<u8"))
        self.words = EliasFano(words.view("<u8"))

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair. A missing parent or child is represented by -1."""
        valid_indices = np.flatnonzero(parents >= 0)
        is_new_parent = run_starts(parents[valid_indices])
        distinct_parents = parents[valid_indices][is_new_parent]
        inverse = np.cumsum(is_new_parent) - 1
        bases = self.words[self.pointers[distinct_parents]]
        stops = self.pointers[distinct_parents + 1]
        positions, is_match = self.words.successors(
            bases[inverse] + words[valid_indices] + 1
        )
        nodes = np.full(len(parents), -1)
        nodes[valid_indices] = np.where(
            is_match & (positions <= stops[inverse]), positions - 1, -1
        )
        return nodes


class Trie:
    """A zero-copy reader for the output of ``build``, backed by any buffer, such as a memory-mapped file."""

    def __init__(self, buffer: Buffer):
        offsets = np.frombuffer(buffer, "<i8", _SECTIONS + 1)
        sections = iter(
            np.split(
                np.frombuffer(buffer, np.uint8, offset=offsets.nbytes), offsets[1:-1]
            )
        )
        self._levels = [_Level(next(sections), next(sections)) for _ in SHIFTS]
        vocabulary = next(sections).view("<i8")
        self._n_common = int(vocabulary[0])
        self._rare = vocabulary[1:]
        self._rare_counts = EliasFano(next(sections).view("<u8"))
        self._codes = dict(zip(VALUE_FIELDS, sections))

    @classmethod
    def mapped(cls, payload: Buffer) -> "Trie":
        """Copy a row's serialised trie to an anonymous memory map, which is aligned and outlives the row's batch."""
        mapping = mmap.mmap(-1, memoryview(payload).nbytes)
        mapping.write(payload)
        return cls(mapping)

    def first_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the lexicon ids in the unigram level and the number of distinct successors of each."""
        unigram_level, bigram_level = self._levels[:2]
        indices = np.arange(len(unigram_level.words))
        words = unigram_level.words[indices[1:]] - 1
        fanouts = np.diff(bigram_level.pointers[indices])
        return words[words < self._n_common], fanouts[words < self._n_common]

    def look_up(
        self, trigrams: np.ndarray, hashes: np.ndarray = _NO_HASHES
    ) -> dict[str, np.ndarray]:
        """Return the quantised codes of all ``VALUE_FIELDS`` for each packed trigram.

        The extra ``rare`` entry has one row per trigram that starts with a rare word, holding that word's count and
        its number of distinct successors.
        """
        ids = unpack(trigrams, self._rare_ids(hashes))
        codes = {name: np.empty(len(ids), np.uint8) for name in VALUE_FIELDS}
        unigram_nodes = np.empty(len(ids), np.int64)
        for batch_indices in np.array_split(
            np.argsort(sort_keys(ids)), len(ids) // _TRIGRAM_BATCH_SIZE + 1
        ):
            paths = self._paths(ids.take(batch_indices, axis=0))
            unigram_nodes[batch_indices] = paths[0]
            for name, (level, _) in VALUE_FIELDS.items():
                codes[name][batch_indices] = self._codes[name][paths[level]]
        return codes | {
            "rare": self._rare_figures(unigram_nodes[ids[:, 0] >= self._n_common])
        }

    def _rare_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to its trie-local id, or to an unused id if the hash is unknown."""
        positions = self._rare.searchsorted(hashes)
        in_bounds = np.flatnonzero(positions < len(self._rare))
        positions[in_bounds[self._rare[positions[in_bounds]] != hashes[in_bounds]]] = (
            len(self._rare)
        )
        return self._n_common + positions

    def _rare_figures(self, unigram_nodes: np.ndarray) -> np.ndarray:
        stats = np.zeros((len(unigram_nodes), 2), np.int64)
        found = np.flatnonzero(unigram_nodes >= 0)
        for column, prefix_sums in zip(
            stats.T, (self._rare_counts, self._levels[1].pointers)
        ):
            column[found] = (
                prefix_sums[unigram_nodes[found] + 1]
                - prefix_sums[unigram_nodes[found]]
            )
        return stats

    def _paths(self, ids: np.ndarray) -> list[np.ndarray]:
        """Return the node indices of sorted trigrams at each level. Each distinct prefix is searched once."""
        paths = [np.zeros(len(ids), np.int64)]
        is_new_prefix = np.zeros(len(ids), bool)
        for level, column in zip(self._levels, ids.T):
            is_new_prefix |= run_starts(column)
            starts = np.flatnonzero(is_new_prefix)
            nodes = level.children(paths[-1][starts], column[starts])
            paths.append(np.repeat(nodes, np.diff(starts, append=len(ids))))
        return paths[1:]
