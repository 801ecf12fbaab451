"""FP-growth with per-label counts, used to prune branches that cannot yield a minimal rule."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from itertools import product

Tokens = tuple[str, ...]
# An itemset with the counts of positive (unwanted) and negative (wanted) rows that contain it.
CountedItemset = tuple[Tokens, int, int]


def grow_rules(
    pattern_base: list[CountedItemset],
    order: list[str],
    min_support: int,
    min_confidence: float,
) -> Iterator[CountedItemset]:
    """Yield the minimal itemsets that extend a low-confidence token to a frequent, confident rule.

    ``pattern_base`` is that token's conditional pattern base: the prefix paths of all rows that
    contain it, each sorted by ``order``. An itemset is pruned only if it is infrequent, if a
    subset is already confident, if one of its tokens excludes no negative row, or if no extension
    can reach ``min_confidence``. Tokens that occur in exactly the same paths are searched as one.
    """
    groups = _group_equivalent_tokens(pattern_base, order)
    rank = {token: i for i, token in enumerate(groups)}
    # Negative row count of each visited itemset, or 0 if no minimal rule can extend it.
    neg_counts: dict[Tokens, int] = {}

    def is_confident(n_pos: int, n_neg: int) -> bool:
        return n_pos > 0 and n_pos / (n_pos + n_neg) >= min_confidence

    def grow(itemset: Tokens, paths: list[CountedItemset]) -> Iterator[CountedItemset]:
        n_pos, n_neg = (sum(path[label] for path in paths) for label in (1, 2))
        neg_counts[itemset] = 0
        # Growing in rank order visits an itemset's subsets before the itemset itself.
        subsets = (itemset[:i] + itemset[i + 1 :] for i in range(len(itemset)))
        if any(
            neg_counts[subset] <= n_neg for subset in subsets if subset in neg_counts
        ):
            return
        if is_confident(n_pos, n_neg):
            yield from (
                (tokens, n_pos, n_neg) for tokens in product(*map(groups.get, itemset))
            )
            return
        neg_counts[itemset] = n_neg
        candidates = _find_candidate_tokens(paths, min_support, n_neg)
        paths = _project_paths(paths, candidates)
        neg_lower_bound = sum(
            neg for tokens, _, neg in paths if len(tokens) == len(candidates)
        )
        if is_confident(n_pos, neg_lower_bound) and any(
            is_confident(*path[1:]) for path in paths
        ):
            paths_by_token = _index_paths_by_token(paths)
            for token in sorted(candidates, key=rank.get):
                token_paths = (paths[i] for i in paths_by_token[token])
                prefixes = [
                    (path[: path.index(token)], pos, neg)
                    for path, pos, neg in token_paths
                ]
                yield from grow((*itemset, token), prefixes)

    return grow((), _project_paths(pattern_base, groups))


def _index_paths_by_token(paths: list[CountedItemset]) -> dict[str, list[int]]:
    paths_by_token = defaultdict(list)
    for i, (tokens, _, _) in enumerate(paths):
        for token in tokens:
            paths_by_token[token].append(i)
    return paths_by_token


def _group_equivalent_tokens(
    paths: list[CountedItemset], order: list[str]
) -> dict[str, list[str]]:
    """Group tokens that occur in exactly the same paths, keyed by each group's first token."""
    paths_by_token = _index_paths_by_token(paths)
    groups = defaultdict(list)
    for token in order:
        groups[tuple(paths_by_token[token])].append(token)
    return {group[0]: group for group in groups.values()}


def _find_candidate_tokens(
    paths: list[CountedItemset], min_support: int, n_neg: int
) -> set[str]:
    """Return tokens in at least ``min_support`` positive and fewer than ``n_neg`` negative rows."""
    counts = _sum_path_counts(
        ((token,), pos, neg) for tokens, pos, neg in paths for token in tokens
    )
    return {
        token for (token,), pos, neg in counts if pos >= min_support and neg < n_neg
    }


def _project_paths(
    paths: list[CountedItemset], allowed: Container[str]
) -> list[CountedItemset]:
    """Project paths onto the ``allowed`` tokens and sum the counts of duplicate paths."""
    return _sum_path_counts(
        (tuple(token for token in tokens if token in allowed), pos, neg)
        for tokens, pos, neg in paths
    )


def _sum_path_counts(paths: Iterable[CountedItemset]) -> list[CountedItemset]:
    totals = defaultdict(lambda: [0, 0])
    for tokens, n_pos, n_neg in paths:
        total = totals[tokens]
        total[0] += n_pos
        total[1] += n_neg
    return [(tokens, *total) for tokens, total in totals.items()]
