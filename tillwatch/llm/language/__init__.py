"""Hierarchical language identification: predict the family, then the language within it."""

from tillwatch.llm.language.identify import (
    UNDETERMINED,
    identify_language,
    keep_identified,
)
from tillwatch.llm.language.model import LanguageModel
from tillwatch.llm.language.training import fit_language_model

__all__ = [
    "UNDETERMINED",
    "LanguageModel",
    "fit_language_model",
    "identify_language",
    "keep_identified",
]
