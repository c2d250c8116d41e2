"""Mix sources to target weights by entropy balancing, then round sampling rates to copy counts."""

from tillwatch.llm.mixing.mix import mix_documents, plan_mix
from tillwatch.llm.mixing.targets import cycling_weights

__all__ = ["cycling_weights", "mix_documents", "plan_mix"]
