"""Distributed operators: numbering, token keys, graphs, components, traversals."""
