"""Colour palettes for the maps."""

from collections.abc import Mapping
from dataclasses import dataclass

from recordlens.settings import JsonSettings

# Marker colours keyed by the raw, unsplit job_title value.
SHORT_MARKER_COLORS = {
    "Dressmaker": "lightskyblue",
    "Milliner": "purple",
    "Tailoress": "yellow",
    "Tailor": "blue",
    "Store Owner": "lightgreen",
    "Store owner": "lightgreen",
    "Milliner; Dressmaker": "blueviolet",
    "Milliner; dressmaker": "blueviolet",
    "Milliner; mantuamaker": "magenta",
    "Milliner; Mantua-Maker": "magenta",
    "Mantuamaker; Milliner": "magenta",
    "Tailoress; apprentices": "orange",
}
LONG_MARKER_COLORS = {
    **SHORT_MARKER_COLORS,
    "Dressmaker; milliner": "blueviolet",
    "Tailor; tailoress": "darkseagreen3",
}


@dataclass(frozen=True)
class Palette(JsonSettings):
    """The colour scheme for one publication.

    Attributes:
        towns: Town fill colours, keyed by top job title.
        other_towns: Fallback fill colour for towns whose top title is unmapped or null.
        markers: Ad and listing marker colours, keyed by unsplit title. Unmapped titles get no fill.
        persons: Fill colour for all biography markers.
    """

    towns: Mapping[str, str]
    other_towns: str
    markers: Mapping[str, str]
    persons: str = "#9cc1d1"


# Palettes for the map report and the slide deck.
REPORT_PALETTE = Palette(
    towns={
        "Apprentices": "lightpink",
        "Dressmaker": "lightskyblue",
        "Mantuamaker": "lightgoldenrod",
        "Milliner": "thistle",
        "Tailor": "lightslategray",
        "Tailoress": "darkseagreen1",
    },
    other_towns="white",
    markers=SHORT_MARKER_COLORS,
)
SLIDE_PALETTE = Palette(
    towns={
        "Apprentices": "#dbaca4",
        "Dressmaker": "#9cc1d1",
        "Mantuamaker": "#ebdc73",
        "Milliner": "#cddec5",
        "Tailor": "#6d6755",
        "Tailoress": "#88a185",
    },
    other_towns="#f8f3d4",
    markers=LONG_MARKER_COLORS,
)
