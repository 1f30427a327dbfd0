"""Graph algorithms that process many graphs at once.

Each edge is a row with a ``source`` and a ``target``, and the ``keys`` columns identify its graph.
Iterations are joins and aggregations by node, so very large graphs and high-degree nodes are
distributed across the cluster. State is checkpointed to shared storage between iterations.
"""
