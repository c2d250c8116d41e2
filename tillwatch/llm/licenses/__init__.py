"""Detect license notices in documents using only built-in DataFrame functions."""

from tillwatch.llm.licenses.scan import Retrieval, scan_licenses
from tillwatch.llm.licenses.templates import STANDARD_NOTICES

__all__ = ["STANDARD_NOTICES", "Retrieval", "scan_licenses"]
