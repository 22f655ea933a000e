"""Specs for locating and parsing titled tables in report sheets."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Report tables contain province-wide figures, so all their records use this operator.
REPORT_OPERATOR = "AER Summary"
REPORT_SHEET = "Tables"


@dataclass(frozen=True)
class ReportSpec:
    """Extraction settings for one titled table in a source's sheets.

    The table starts at the first row that contains ``title_marker`` and ends before the first
    label that starts with ``stop_prefix`` when lower-cased (``None`` reads to the end).
    ``unit_factor`` converts its values to cubic metres per day. ``aliases`` replaces whole
    labels, case-sensitively, before they are upper-cased.
    """

    spec_name: str
    source_name: str
    title_marker: str
    stop_prefix: str | None
    unit_factor: float
    aliases: Mapping[str, str] = field(default_factory=dict)


# Specs for the two published reports. The "Gasa" alias strips a footnote marker from the label.
OIL = ReportSpec(
    spec_name="oil_output",
    source_name="crude_oil",
    title_marker="Table S4.1",
    stop_prefix="number of wells placed on production",
    unit_factor=1_000.0,
)
GAS = ReportSpec(
    spec_name="gas_output",
    source_name="natural_gas",
    title_marker="Table S5.1",
    stop_prefix="number of new wells placed on production",
    unit_factor=1_000_000.0,
    aliases={"Gasa": "Gas"},
)
PRODUCTION_SPECS = (OIL, GAS)
