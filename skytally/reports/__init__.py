"""The six standard operations reports, their two rule sets and their filtered views."""

from skytally.reports.rules import RAW, RAW_STRICT, WAREHOUSE, Rules
from skytally.reports.standard import REPORT_NAMES, Reports

__all__ = ["RAW", "RAW_STRICT", "REPORT_NAMES", "WAREHOUSE", "Reports", "Rules"]
