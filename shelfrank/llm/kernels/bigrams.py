"""Bigram model kernels, each processing one text batch, vocabulary partition or grid cell of word pairs.

Words are represented by their 64-bit hash, and later by their index in the sorted vocabulary partition.
Within a cell, a pair of these indices is packed into one integer, ``context << 32 | dish``. "Dish" (the
predicted word), "customer" and "table" follow Chinese restaurant process terminology.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrank.llm.kernels.pieces import SHARD, Inbox, GridMessage, pack, unpack_all
from shelfrank.llm.kernels.seating import PitmanYor
from shelfrank.llm.kernels.texts import hash_words

SCORE_DTYPES = {
    "n_tokens": np.int64,
    "n_known": np.int64,
    "base_score": np.float64,
    "score": np.float64,
}

# End-of-text token, also used as the context of each text's first word.
_BOUNDARY = 0
_DISH_BITS = 32
_ENTRIES_AT_ONCE = 1 << 20
_PSEUDOCOUNT = 0.1


@dataclass(frozen=True)
class GibbsState:
    """Model constants and the root restaurant's totals after Gibbs sweep ``number``."""

    contexts: PitmanYor
    root: PitmanYor
    seed: int
    n_tokens: int
    n_types: int
    number: int = 0
    root_customers: int = 0
    root_tables: int = 0

    def part(self, name: str, ahead: int = 0) -> str:
        """Return the message part name for this sweep, or for the one ``ahead`` sweeps later."""
        return f"{name}/{self.number + ahead}"

    def random(self, row: int | None, col: int | None) -> np.random.Generator:
        """Return an RNG for this sweep and grid address that is deterministic across tasks and retries."""
        return np.random.default_rng(
            [
                self.seed,
                self.number,
                *(0 if index is None else index + 1 for index in (row, col)),
            ]
        )

    def root_probabilities(self, inbox: Inbox) -> np.ndarray:
        """Return the root probability of each word in a grid column, plus a final out-of-vocabulary entry."""
        customers, tables = (
            np.append(inbox.one(self.part(name)), 0)
            for name in ("root_customers", "root_tables")
        )
        backoff_mass = self.root.openness(self.root_tables) / (self.n_types + 1)
        return self.root.predict(customers, tables, backoff_mass, self.root_customers)


class Tokens(NamedTuple):
    """Parallel arrays of context hashes, token hashes and text keys."""

    contexts: np.ndarray
    dishes: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Tokens:
        """Tokenize a batch with ``key`` and ``text`` columns."""
        word_hashes, n_words = hash_words(batch["text"])
        dishes = np.insert(word_hashes.view(np.int64), n_words.cumsum(), _BOUNDARY)
        return cls(
            np.roll(dishes, 1), dishes, np.repeat(batch["key"].to_numpy(), n_words + 1)
        )

    def cells(self, grid: int) -> np.ndarray:
        """Return the row-major index of each token's grid cell."""
        return self.contexts % grid * grid + self.dishes % grid

    def by_row(self, grid: int, rows: range) -> Iterator[GridMessage]:
        """Yield the tokens of each grid row in ``rows``, for a downstream task to partition into cells."""
        for row, indices in _group_indices(self.contexts % grid):
            if row in rows:
                yield GridMessage(
                    row, None, SHARD, pack(*(values[indices] for values in self))
                )

    def by_cell(
        self, grid: int, rows: range
    ) -> Iterator[tuple[int, int, np.ndarray, list[np.ndarray]]]:
        """Yield (row, col, token indices, dictionary-encoded contexts and dishes) for each cell in ``rows``."""
        for cell, indices in _group_indices(self.cells(grid)):
            if cell // grid in rows:
                dict_arrays = [
                    pa.array(hashes[indices]).dictionary_encode()
                    for hashes in (self.contexts, self.dishes)
                ]
                encoded = [
                    np.asarray(values, np.int64)
                    for array in dict_arrays
                    for values in (array.dictionary, array.indices)
                ]
                yield *divmod(cell, grid), indices, encoded


def count_words(tokens: Tokens, grid: int) -> Iterator[GridMessage]:
    keys, counts = np.unique(tokens.dishes, return_counts=True)
    for row, indices in _group_indices(keys % grid):
        yield GridMessage(row, None, SHARD, pack(keys[indices], counts[indices]))


def merge_words(inbox: Inbox) -> Iterator[GridMessage]:
    """Merge partial word counts. Each token also occurs once as a context, so both roles share the same counts."""
    keys, counts = _merge_counts(inbox.shares())
    for role, address in (("context", (inbox.row, None)), ("dish", (None, inbox.row))):
        yield GridMessage(
            *address, f"{role}_keys", pack(np.diff(keys, prepend=0)), len(keys)
        )
        yield GridMessage(*address, f"{role}_counts", pack(counts), int(counts.sum()))


def count_pairs(tokens: Tokens, grid: int, rows: range) -> Iterator[GridMessage]:
    for row, col, _, (context_keys, contexts, dish_keys, dishes) in tokens.by_cell(
        grid, rows
    ):
        pairs, counts = np.unique(
            contexts * len(dish_keys) + dishes, return_counts=True
        )
        yield GridMessage(
            row,
            col,
            SHARD,
            pack(context_keys, dish_keys, np.diff(pairs, prepend=0), counts),
        )


def merge_pairs(inbox: Inbox) -> Iterator[GridMessage]:
    context_vocab = inbox.one("context_keys").cumsum()
    dish_vocab = inbox.one("dish_keys").cumsum()

    def reindex_pairs(
        context_keys: np.ndarray,
        dish_keys: np.ndarray,
        deltas: np.ndarray,
        counts: np.ndarray,
    ):
        contexts, dishes = np.divmod(deltas.cumsum(), len(dish_keys))
        contexts = _lookup_sorted(context_vocab, context_keys)[contexts]
        dishes = _lookup_sorted(dish_vocab, dish_keys)[dishes]
        return contexts << _DISH_BITS | dishes, counts

    pairs, customers = _merge_counts(
        reindex_pairs(*arrays) for arrays in inbox.shares()
    )
    yield GridMessage(inbox.row, inbox.col, "pairs", pack(np.diff(pairs, prepend=0)))
    yield GridMessage(
        inbox.row, inbox.col, "customers", pack(customers), int(customers.sum())
    )


def seat_contexts(inbox: Inbox, last: GibbsState) -> Iterator[GridMessage]:
    """Sample table counts for a cell's pairs (initially one each) and emit partial sums to its row and column."""
    contexts, dishes = np.divmod(inbox.one("pairs").cumsum(), 1 << _DISH_BITS)
    tables = np.ones(len(contexts), np.int64)
    if last.number:
        rates = last.contexts.draw_rates(
            inbox.one(last.part("context_tables")), last.random(inbox.row, None)
        )
        rates = rates[contexts] * last.root_probabilities(inbox)[dishes]
        tables = last.contexts.draw_tables(
            inbox.one("customers"), rates, last.random(inbox.row, inbox.col)
        )
    yield GridMessage(inbox.row, inbox.col, SHARD, pack(tables))
    yield GridMessage(inbox.row, None, SHARD, pack(np.bincount(contexts, tables)))
    yield GridMessage(None, inbox.col, SHARD, pack(np.bincount(dishes, tables)))


def seat_root(inbox: Inbox, last: GibbsState) -> Iterator[GridMessage]:
    """Finish a Gibbs sweep by aggregating the partial table counts.

    Each context table is a customer of the root, so root table counts are sampled from a column's sums.
    """
    sums = np.empty(0, np.int64)
    for (tables,) in inbox.shares():
        sums = np.pad(sums, (0, max(len(tables) - len(sums), 0)))
        sums[: len(tables)] += tables
    if inbox.row is not None:
        counts_by_part = {
            "context_tables" if inbox.col is None else "pair_tables": sums
        }
    else:
        rate = last.root.draw_rates(
            last.root_tables or last.n_types, last.random(None, None)
        ) / (last.n_types + 1)
        tables = last.root.draw_tables(
            sums, np.full(len(sums), rate), last.random(None, inbox.col)
        )
        counts_by_part = {"root_customers": sums, "root_tables": tables}
    for name, values in counts_by_part.items():
        yield GridMessage(
            inbox.row,
            inbox.col,
            last.part(name, ahead=1),
            pack(values),
            int(values.sum()),
        )


def sample_cells(tokens: Tokens, grid: int, stride: int) -> Iterator[GridMessage]:
    """Estimate each cell's token count by sampling one token in every ``stride``."""
    cells, counts = np.unique(
        Tokens(*(values[::stride] for values in tokens)).cells(grid), return_counts=True
    )
    return (
        GridMessage(*divmod(cell, grid), SHARD, b"", n * stride)
        for cell, n in zip(cells.tolist(), counts.tolist())
    )


def address_tokens(tokens: Tokens, grid: int, rows: range) -> Iterator[GridMessage]:
    """Route tokens to their grid cells, along with their run-length encoded text keys."""
    for row, col, indices, encoded in tokens.by_cell(grid, rows):
        keys = tokens.keys[indices]
        run_starts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
        yield GridMessage(
            row,
            col,
            SHARD,
            pack(*encoded, keys[run_starts], np.diff(run_starts, append=len(keys))),
        )


def score_tokens(
    inbox: Inbox, samples: Sequence[GibbsState], shards: int
) -> Iterator[GridMessage]:
    """Compute partial scores per text for this cell's tokens. Probabilities are averaged over the Gibbs samples."""
    model = samples[0]
    context_vocab, dish_vocab, pair_vocab = (
        inbox.one(p).cumsum() for p in ("context_keys", "dish_keys", "pairs")
    )

    def read_padded(part: str) -> np.ndarray:
        """Read a part and append a 0 for entries not seen in training."""
        return np.append(inbox.one(part), 0)

    context_counts, dish_counts, customers = map(
        read_padded, ("context_counts", "dish_counts", "customers")
    )
    mean_tables = sum(
        read_padded(sample.part("pair_tables")) for sample in samples
    ) / len(samples)
    backoff_weights = np.column_stack(
        [
            model.contexts.openness(read_padded(s.part("context_tables")))
            for s in samples
        ]
    )
    root_probs = np.column_stack(
        [sample.root_probabilities(inbox) for sample in samples]
    )
    unigram_log_probs = np.log10(
        (dish_counts + _PSEUDOCOUNT)
        / (model.n_tokens + _PSEUDOCOUNT * (model.n_types + 1))
    )

    def score_shard(
        context_keys, contexts, dish_keys, dishes, keys, run_lengths
    ) -> list[np.ndarray]:
        contexts = _lookup_sorted(context_vocab, context_keys)[contexts]
        dishes = _lookup_sorted(dish_vocab, dish_keys)[dishes]
        pairs = _lookup_sorted(pair_vocab, contexts << _DISH_BITS | dishes)
        backoff_mass = np.einsum(
            "ij,ij->i",
            backoff_weights.take(contexts, axis=0),
            root_probs.take(dishes, axis=0),
        ) / len(samples)
        probs = model.contexts.predict(
            customers[pairs], mean_tables[pairs], backoff_mass, context_counts[contexts]
        )
        token_metrics = (
            (dishes < len(dish_vocab)).astype(np.int64),
            unigram_log_probs[dishes],
            np.log10(probs),
        )
        return [
            keys,
            run_lengths,
            *(
                np.add.reduceat(metric, run_lengths.cumsum() - run_lengths)
                for metric in token_metrics
            ),
        ]

    for keys, *sums in _coalesce_batches(
        score_shard(*arrays) for arrays in inbox.shares()
    ):
        for shard, indices in _group_indices(keys % shards):
            yield GridMessage(
                shard,
                None,
                SHARD,
                pack(
                    keys[indices], *(values[indices].view(np.int64) for values in sums)
                ),
            )


def sum_scores(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Aggregate a batch of partial scores from ``score_tokens`` into one row per text."""
    keys, *sums = unpack_all(pieces)
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    totals = [
        np.bincount(group_ids, values.view(dtype)).astype(dtype)
        for values, dtype in zip(sums, SCORE_DTYPES.values())
    ]
    return pa.record_batch([unique_keys, *totals], ["key", *SCORE_DTYPES])


def _group_indices(group_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return (group ID, ascending indices) for each non-empty group."""
    sizes = np.bincount(group_ids)
    order = np.argsort(group_ids.astype(np.min_scalar_type(len(sizes))), kind="stable")
    unique_ids = np.flatnonzero(sizes)
    return zip(unique_ids.tolist(), np.split(order, sizes[unique_ids].cumsum()))


def _coalesce_batches(
    batches: Iterable[Sequence[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate small columnar batches into larger ones of bounded length."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered >= _ENTRIES_AT_ONCE:
            yield list(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))


def _merge_counts(
    batches: Iterable[Sequence[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Incrementally merge (keys, counts) batches into sorted unique keys and their total counts."""
    unique_keys = np.empty(0, np.int64)
    totals = np.empty(0)
    for keys, counts in _coalesce_batches(batches):
        unique_keys, group_ids = np.unique(
            np.append(unique_keys, keys), return_inverse=True
        )
        totals = np.bincount(group_ids, np.append(totals, counts))
    return unique_keys, totals.astype(np.int64)


def _lookup_sorted(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing.

    Queries are searched in sorted order because it is faster.
    """
    positions = np.zeros(len(queries), np.int64)
    order = np.argsort(queries)
    if len(sorted_keys):
        indices = sorted_keys.searchsorted(sorted_queries := queries[order])
        positions[order] = np.where(
            sorted_keys.take(indices, mode="clip") == sorted_queries,
            indices,
            len(sorted_keys),
        )
    return positions
