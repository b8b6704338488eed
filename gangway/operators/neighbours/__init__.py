"""Exact nearest-neighbour search over rows with missing values.

``index`` partitions the donors into cells of bounded size, and ``search`` routes each missing
value to the few cells that may contain its nearest donors. ``kernels`` implements the vectorized
computation within a cell, and ``boxes`` organizes that cell's donors.
"""

from gangway.operators.neighbours.search import NeighbourSearch

__all__ = ["NeighbourSearch"]
