"""Brute-force reference implementations for testing the distributed algorithms."""

from collections import defaultdict


def find_connected_components(nodes, node_key_pairs):
    """Return the connected components formed by linking nodes that share a key."""
    component_by_node = {node: {node} for node in nodes}
    nodes_by_key = defaultdict(list)
    for node, key in node_key_pairs:
        nodes_by_key[key].append(node)
    for linked_nodes in nodes_by_key.values():
        merged = set().union(*(component_by_node[node] for node in linked_nodes))
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


def dedupe_greedily(rows):
    """Deduplicate (row, keys) pairs in priority order, flagging kept rows that share a key with an earlier row."""
    kept_keys, seen_keys, kept_rows = set(), set(), []
    for row, keys in rows:
        if not keys & kept_keys:
            kept_rows.append((row, bool(keys & seen_keys)))
            kept_keys |= keys
        seen_keys |= keys
    return kept_rows


def edit_distance(left, right):
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


def pairwise_auc(labeled_scores):
    """Compute ROC AUC from (label, score) pairs by comparing every positive with every negative."""
    positives, negatives = (
        [score for label, score in labeled_scores if label is target]
        for target in (True, False)
    )
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )
