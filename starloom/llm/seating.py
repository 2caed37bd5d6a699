"""Gibbs sampling of the seating arrangement in one shard of a Chinese restaurant franchise.

The model is Teh's (A Hierarchical Bayesian Language Model based on Pitman-Yor Processes, 2006). Each context is a
restaurant, each word that follows it a dish, and each table sends one customer to the restaurant of the context that
is one word shorter. Predictions need only the table count of each dish, so only those counts are sampled. Given the
parent's probabilities and one Gamma variable per restaurant, dishes are independent and are all resampled at once.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from starloom.llm.arrays import (
    run_start_mask,
    hash_columns,
    factorize,
    run_ids,
    stable_sort,
)

# Table counts are sampled from the exact distribution for dishes with at most this many customers.
_MAX_EXACT_CUSTOMERS = 256


class TableSampler:
    """Samples the table count ``t`` of a dish with ``c`` customers, in proportion to ``S(c, t) * weight ** t``.

    ``S`` are the generalised Stirling numbers of the discount: the total weight of all seatings at ``t`` tables.
    """

    def __init__(self, discount: float):
        self.discount = discount
        log_s = np.full((_MAX_EXACT_CUSTOMERS + 1, _MAX_EXACT_CUSTOMERS + 1), -np.inf)
        np.fill_diagonal(log_s, 0)
        for n in range(1, _MAX_EXACT_CUSTOMERS):
            log_existing_table = (
                np.log(n - discount * np.arange(1, n + 1)) + log_s[1 : n + 1, n]
            )
            log_s[1 : n + 1, n + 1] = np.logaddexp(log_s[:n, n], log_existing_table)
        self.log_stirling = log_s

    def draw(
        self,
        customers: np.ndarray,
        weight: np.ndarray | float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample each dish's table count. With a scalar weight, equal customer counts reuse one distribution."""
        tables = np.minimum(customers, 1)
        # The number of tables beyond the first decays like a Poisson count with mean ``weight / discount``.
        max_tables = np.minimum(customers, 12 + 2 * weight / self.discount)
        needs_approximation = customers > _MAX_EXACT_CUSTOMERS
        pending = np.flatnonzero((max_tables > 1) & ~needs_approximation)
        limit = 2
        while len(pending):
            within_limit = max_tables[pending] <= limit
            dishes = pending.compress(within_limit)
            pending = pending.compress(~within_limit)
            cases, weights, case_idx = _distinct_cases(customers, weight, dishes)
            log_p = self.log_stirling[1 : limit + 1].take(cases, axis=1) + np.arange(
                limit
            )[:, None] * np.log(weights)
            cum_weights = np.cumsum(np.exp(log_p - log_p.max(axis=0)), axis=0)
            cum_weights = (
                cum_weights if np.ndim(weight) else cum_weights.take(case_idx, axis=1)
            )
            thresholds = cum_weights[-1] * rng.random(len(dishes))
            tables[dishes] = 1 + (cum_weights[:-1] < thresholds).sum(
                axis=0, dtype=np.int16
            )
            limit *= 2
        dishes = np.flatnonzero(needs_approximation)
        cases, weights, case_idx = _distinct_cases(customers, weight, dishes)
        tables[dishes] = 1 + rng.binomial(
            customers[dishes] - 1, self._opening_rate(cases, weights)[case_idx]
        )
        return tables

    def _opening_rate(
        self, customers: np.ndarray, weight: np.ndarray | float
    ) -> np.ndarray:
        """Approximate tables per customer for large counts, at the saddle point of the Stirling generating function.

        Newton's method solves ``customers = weight * z * (1 - z) ** (discount - 1)`` for the logit of that point.
        """
        logit = target = np.log(customers / weight)
        for _ in range(5):
            log1m_z = -np.logaddexp(0, logit)
            logit = logit - (logit + self.discount * log1m_z - target) / (
                1 + self.discount * np.expm1(log1m_z)
            )
        mean = (
            -weight / self.discount * np.expm1(-self.discount * np.logaddexp(0, logit))
        )
        return np.minimum(mean / customers, 1)


_samplers: dict[float, TableSampler] = {}


def _get_sampler(discount: float) -> TableSampler:
    """Return a sampler cached across a task's shards. Unlike ``functools.cache``, a dict is pickled with the task."""
    if discount not in _samplers:
        _samplers[discount] = TableSampler(discount)
    return _samplers[discount]


def _distinct_cases(
    customers: np.ndarray, weight: np.ndarray | float, dishes: np.ndarray
) -> tuple:
    """Return the customer counts and weights that need a distribution, and each dish's index into them."""
    if np.ndim(weight):
        return customers[dishes], weight[dishes], slice(None)
    unique_idx, case_idx = factorize(customers[dishes])
    return customers[dishes[unique_idx]], weight, case_idx


class _DishIndex(NamedTuple):
    """The dishes of one context length, sorted by ``restaurant``, each with one representative n-gram."""

    example: np.ndarray
    restaurant: np.ndarray
    parent: np.ndarray


def _build_dish_indexes(
    ngrams: Sequence[np.ndarray],
) -> Iterator[tuple[_DishIndex, np.ndarray, np.ndarray]]:
    """Yield the dish index, the n-gram positions sorted by dish, and their dish ids, for each context length from 0.

    A stable sort by the longer context keeps the words of a restaurant in order, so each length takes one sort.
    """
    order, words = stable_sort(ngrams[-1])
    new_dish = run_start_mask(words)
    dish = run_ids(new_dish)
    restaurant = np.zeros(len(order), np.int32)
    starts = np.flatnonzero(new_dish)
    yield _DishIndex(order[starts], restaurant[starts], restaurant[starts]), order, dish
    for column in reversed(ngrams[:-1]):
        contexts = restaurant * (np.int64(column.max()) + 1)
        perm, contexts = stable_sort(
            np.add(
                contexts, column[order], out=contexts, dtype=np.int64, casting="unsafe"
            )
        )
        order = order[perm]
        parent = dish[perm]
        new_context = run_start_mask(contexts)
        new_dish = new_context | run_start_mask(parent)
        dish = run_ids(new_dish)
        restaurant = run_ids(new_context)
        starts = np.flatnonzero(new_dish)
        # Cast to intp once: these are used as indexes in every sweep, and NumPy would upcast them each time.
        yield _DishIndex(
            order[starts],
            restaurant[starts].astype(np.intp),
            parent[starts].astype(np.intp),
        ), order, dish


class _LevelSummary(NamedTuple):
    """The data that a Gibbs sweep needs for one context length. Fixed dishes appear only as aggregates.

    Each free dish has a ``restaurant``, a ``parent`` among the parent level's free dishes, and the ``customers`` it has
    in every seating. Only restaurants that are shared or have a free dish are indexed and have ``fixed_customers``.
    """

    restaurant: np.ndarray
    parent: np.ndarray
    customers: np.ndarray
    is_shared: np.ndarray
    fixed_customers: np.ndarray
    shared_restaurants: np.ndarray


class _Dishes(NamedTuple):
    """A level's full dish index, its fixed customer counts, and the dishes and restaurants included in its summary."""

    menu: _DishIndex
    fixed: np.ndarray
    fixed_customers: np.ndarray
    free: np.ndarray
    restaurants: np.ndarray


class Level:
    """A shard's restaurants and dishes for one context length.

    A restaurant or dish is *shared* if other shards also have customers there. Their counts come from the last
    sync, and a shard owns a shared dish's tables in proportion to its customers. A dish is *free* if it is
    shared or can have several customers. All others have only one possible seating, so only free dishes are sampled.
    """

    def __init__(self, summary: _LevelSummary, discount: float, strength: float):
        self.outline = summary
        self.discount = discount
        self.strength = strength
        self.sampler = _get_sampler(discount)
        self.shared = np.flatnonzero(summary.is_shared)
        self.parent = summary.parent.astype(np.intp)
        # Per-restaurant customer and table counts from fixed dishes and other shards.
        self.other_customers = summary.fixed_customers.astype(np.float64)
        self.other_tables = self.other_customers.copy()
        is_start = run_start_mask(summary.restaurant)
        self.visited = summary.restaurant[is_start].astype(np.intp)
        self.restaurant = np.cumsum(is_start) - 1

        self.own_customers = summary.customers.astype(np.float64)
        self.remote = np.zeros(len(is_start))
        self.tables = self.own_tables = np.minimum(self.own_customers, 1)

    def seat(self, tables: np.ndarray) -> None:
        """Set the table counts of the free dishes, clamped to the range their customer counts allow."""
        customers = self.own_customers + self.remote
        self.tables = np.minimum(np.maximum(tables, 1), customers)
        self.own_tables = (
            self.tables * self.own_customers / np.maximum(customers, 1e-12)
        )

    def reseat(
        self, parent_probs: np.ndarray | float, rng: np.random.Generator
    ) -> None:
        """Resample the table counts of the free dishes, given their probabilities in the parent restaurant."""
        scale = self.discount * rng.standard_gamma(
            self._visited_tables() + self.strength / self.discount
        )
        weight = (
            scale[self.restaurant] if np.ndim(parent_probs) else scale[0]
        ) * parent_probs
        customers = np.rint(self.own_customers + self.remote).astype(np.int64)
        self.seat(self.sampler.draw(customers, np.maximum(weight, 1e-30), rng))

    def draw_probabilities(
        self,
        dish_ids: np.ndarray,
        parent_probs: np.ndarray | float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample the probabilities of the given free dishes from their posterior, once per distinct dish."""
        dishes = np.flatnonzero(np.bincount(dish_ids))
        customers, tables = (
            values[self.restaurant[dishes]] for values in self._visited_totals()
        )
        discounted_counts = (
            self.own_customers + self.remote - self.discount * self.tables
        )[dishes]
        parent_probs = np.broadcast_to(parent_probs, len(self.tables))[dishes]
        alpha = (
            discounted_counts + (self.strength + self.discount * tables) * parent_probs
        )
        samples = np.zeros(len(self.tables))
        samples[dishes] = rng.beta(
            np.maximum(alpha, 1e-30),
            np.maximum(customers + self.strength - alpha, 1e-9),
        )
        return samples[dish_ids]

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the customer and table counts of every restaurant."""
        customers = self.other_customers.copy()
        tables = self.other_tables.copy()
        customers[self.visited], tables[self.visited] = self._visited_totals()
        return customers, tables

    def predict(self, dishes: _Dishes, parent_probs: np.ndarray | float) -> np.ndarray:
        """Return the predictive probability of every dish in its restaurant."""
        customers, tables = (dishes.fixed_customers.copy() for _ in range(2))
        customers[dishes.restaurants], tables[dishes.restaurants] = self.totals()
        probs = dishes.fixed * (1 - self.discount)
        restaurant = dishes.menu.restaurant
        probs[dishes.free] = (
            self.own_customers + self.remote - self.discount * self.tables
        )
        probs += (self.strength + self.discount * tables)[restaurant] * parent_probs
        probs /= (self.strength + customers)[restaurant]
        return probs

    def _visited_totals(self) -> tuple[np.ndarray, np.ndarray]:
        customers = self.other_customers[self.visited] + np.bincount(
            self.restaurant, self.own_customers
        )
        return customers, self._visited_tables()

    def _visited_tables(self) -> np.ndarray:
        return self.other_tables[self.visited] + np.bincount(
            self.restaurant, self.own_tables
        )


class Seating:
    """The levels of one shard, from the empty context to the longest. Gibbs sweeps do not need the n-grams."""

    def __init__(
        self,
        shared_keys: np.ndarray,
        summaries: Sequence[_LevelSummary],
        discounts: Sequence[float],
        strength: float,
        vocab_size: int,
    ):
        self.shared_keys = shared_keys
        self.uniform = 1 / vocab_size
        self.levels = [
            Level(*level, strength) for level in zip(summaries, discounts, strict=True)
        ]
        for depth, level in reversed(list(enumerate(self.levels))):
            level.tables = level.own_tables = np.minimum(level.own_customers, 1)
            self._send_up(depth)

    def outline(self) -> list[np.ndarray]:
        """Return the state that is constant across sweeps, as arrays of non-negative integers."""
        return [
            self.shared_keys,
            *(values for level in self.levels for values in level.outline),
        ]

    @classmethod
    def of(
        cls,
        arrays: Sequence[np.ndarray],
        discounts: Sequence[float],
        strength: float,
        vocab_size: int,
    ) -> Self:
        """Rebuild a seating in its initial state from the arrays returned by ``outline``."""
        n_fields = len(_LevelSummary._fields)
        summaries = [
            _LevelSummary(*arrays[start : start + n_fields])
            for start in range(1, len(arrays), n_fields)
        ]
        return cls(arrays[0], summaries, discounts, strength, vocab_size)

    def shared_counts(self) -> list[np.ndarray]:
        """Return the customer and table counts for each of ``shared_keys``, including known remote counts."""
        parts = []
        for level in self.levels:
            parts.append(
                (
                    (level.own_customers + level.remote)[level.shared],
                    np.zeros(len(level.shared)),
                )
            )
            parts.append(
                [values[level.outline.shared_restaurants] for values in level.totals()]
            )
        return [np.concatenate(column) for column in zip(*parts, strict=True)]

    def resume(
        self,
        tables: Sequence[np.ndarray],
        remote_customers: np.ndarray,
        remote_tables: np.ndarray,
    ) -> None:
        """Restore saved table counts and apply the other shards' counts for each of ``shared_keys``."""
        start = 0
        for level in self.levels:
            restaurants = level.outline.shared_restaurants
            middle = start + len(level.shared)
            end = middle + len(restaurants)
            level.remote[level.shared] = remote_customers[start:middle]
            level.other_customers[restaurants] += remote_customers[middle:end]
            level.other_tables[restaurants] += remote_tables[middle:end]
            start = end
        for depth in reversed(range(len(self.levels))):
            self.levels[depth].seat(tables[depth])
            self._send_up(depth)

    def sweep(self, rng: np.random.Generator) -> None:
        """Run one Gibbs sweep: sample parent probabilities top-down, then resample table counts bottom-up."""
        parent_probs = [self.uniform]
        for level, child in pairwise(self.levels):
            parent_probs.append(
                level.draw_probabilities(child.parent, parent_probs[-1], rng)
            )
        for depth in reversed(range(len(self.levels))):
            self.levels[depth].reseat(parent_probs[depth], rng)
            self._send_up(depth)

    def _send_up(self, depth: int) -> None:
        """Propagate a level's table counts to its parent level as customer counts."""
        if depth:
            parent_level, level = self.levels[depth - 1 : depth + 1]
            child_tables = np.bincount(
                level.parent, level.own_tables, len(parent_level.tables)
            )
            parent_level.own_customers = np.add(
                parent_level.outline.customers, child_tables, dtype=np.float64
            )


class Franchise(Seating):
    """A seating built from one shard's n-grams, including the fixed dishes needed for prediction."""

    def __init__(
        self,
        ngrams: Sequence[np.ndarray],
        counts: np.ndarray,
        is_split: np.ndarray,
        discounts: Sequence[float],
        strength: float,
        vocab_size: int,
    ):
        """``ngrams`` are columns of word ids, with the predicted word last. Equal n-grams must be in the same shard."""
        dish_indexes, (*_, self._order), (*_, self._dish) = zip(
            *_build_dish_indexes(ngrams), strict=True
        )
        counts = customers = np.bincount(self._dish, counts[self._order])
        self.dishes, summaries, keys = [], [], []
        for depth, index in reversed(list(enumerate(dish_indexes))):
            in_shared = is_split[index.example] | (depth == 0)
            is_shared = in_shared & (depth < len(ngrams) - 1)
            is_free = (counts > 1) | is_shared
            free = np.flatnonzero(is_free)
            starts = np.flatnonzero(in_shared & run_start_mask(index.restaurant))
            fixed = counts * ~is_free
            fixed_customers = np.bincount(index.restaurant, fixed)
            restaurant_ids = index.restaurant[np.concatenate([free, starts])]
            unique_idx, codes = factorize(restaurant_ids)
            restaurants, (restaurant, shared) = restaurant_ids[unique_idx], np.split(
                codes, [len(free)]
            )
            if summaries:
                free_positions = np.cumsum(is_free, dtype=np.int32) - 1
                summaries[0] = summaries[0]._replace(
                    parent=free_positions[summaries[0].parent]
                )
            dish_fields = (
                restaurant,
                index.parent[free],
                customers[free],
                is_shared[free],
            )
            summaries.insert(
                0, _LevelSummary(*dish_fields, fixed_customers[restaurants], shared)
            )
            self.dishes.insert(
                0, _Dishes(index, fixed, fixed_customers, free, restaurants)
            )
            words = ngrams[-depth - 1 :]
            keys[:0] = _keys(depth, words, index.example[is_shared]), _keys(
                depth, words[:-1], index.example[starts]
            )
            customers = np.bincount(index.parent, fixed)
            counts = customers + np.bincount(
                index.parent[free], counts[free], len(customers)
            )
        super().__init__(
            np.concatenate(keys), summaries, discounts, strength, vocab_size
        )

    @property
    def dish_of(self) -> np.ndarray:
        """The dish id of each n-gram at the deepest level."""
        dish_ids = np.empty_like(self._dish)
        dish_ids[self._order] = self._dish
        return dish_ids

    def predict(self) -> np.ndarray:
        """Return the probability of each n-gram's last word under the current seating."""
        return self.predict_dishes().take(self.dish_of)

    def predict_dishes(self) -> np.ndarray:
        """Return the probability of each dish at the deepest level under the current seating."""
        probs = np.array([self.uniform])
        for level, dishes in zip(self.levels, self.dishes, strict=True):
            probs = level.predict(dishes, probs[dishes.menu.parent])
        return probs


def _keys(depth: int, words: Sequence[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Return hash keys that identify contexts, or dishes with their contexts, consistently across shards."""
    return hash_columns(
        np.full(len(rows), depth + 1), *(column[rows] for column in words)
    )
