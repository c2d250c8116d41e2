"""A class-balanced random forest, trained with the two phases of PLANET (Panda et al. 2009).

Large nodes are split using histograms aggregated across all tasks; one pass covers a whole level
for a batch of trees. Once a node fits in a single task, its rows are shuffled to that task, which
builds the rest of the subtree locally. MLlib's forest makes passes for all 30 levels instead, which
is about ten times slower for fully grown trees.
"""

from tillwatch.models.forest.learner import ForestModel, RandomForest

__all__ = ["ForestModel", "RandomForest"]
