"""Detect and redact PII: regexes generate candidate spans, and boosted trees classify them."""

from tillwatch.llm.personal_data.examples import made_up_examples
from tillwatch.llm.personal_data.model import SpanModel, fit_span_model
from tillwatch.llm.personal_data.patterns import KINDS, RULE_KINDS
from tillwatch.llm.personal_data.redact import find_personal_data

__all__ = [
    "KINDS",
    "RULE_KINDS",
    "SpanModel",
    "find_personal_data",
    "fit_span_model",
    "made_up_examples",
]
