"""Second-order gradient boosting for log loss (Chen and Guestrin 2016; Ke et al. 2017).

MLlib's boosted trees use first-order steps and support neither a leaf limit nor an L2 penalty.
``histograms`` aggregates gradients on the executors, ``growth`` builds trees from those aggregates,
and ``learner`` runs the boosting loop.
"""

from tillwatch.models.boosting.learner import (
    DEPTHWISE,
    LEAFWISE,
    BoostedModel,
    Boosting,
)

__all__ = ["DEPTHWISE", "LEAFWISE", "BoostedModel", "Boosting"]
