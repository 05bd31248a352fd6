"""Reference implementation of connected components."""


def reference_component_ids(ids, edges):
    """Return the lowest non-null id in each node's component. Edges are index pairs into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
