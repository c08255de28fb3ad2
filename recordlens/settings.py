"""Study configuration: geographic scope, spelling normalization and exclusions."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Self

# Maps raw job title spellings to their canonical form.
TITLE_SPELLINGS = {
    "apprentices": "Apprentices",
    "dressmaker": "Dressmaker",
    "Mantua-Maker": "Mantuamaker",
    "mantuamaker": "Mantuamaker",
    "milliner": "Milliner",
    "tailoress": "Tailoress",
}


class JsonSettings:
    """Base class for settings that can be loaded from a JSON file."""

    @classmethod
    def from_json(cls, path: str) -> Self:
        """Load settings from a JSON file. Omitted attributes keep their defaults."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))


@dataclass(frozen=True)
class Study(JsonSettings):
    """Study-specific configuration shared by the jobs.

    Attributes:
        state: The state to aggregate and map.
        directory_town: The town whose directory is mapped at street level.
        directory_title: The source name shown for every directory entry.
        directory_ad_ids: Ad IDs that are legitimately shared by all entries of a directory.
        town_aliases: Mapping from historical to current town spellings.
        title_spellings: Mapping from raw job title spellings to canonical titles.
        main_titles: The job titles whose trends are charted.
        known_ad_dates: Mapping from ad ID to a fallback date for persons with no ad date.
        excluded_from_marriages: Persons excluded from the marriage analysis.
        excluded_from_street_map: Persons excluded from the street-level map.
        excluded_from_state_map: Towns excluded from the town-level point map.
        keep_share: The fraction of removable boundary vertices retained by simplification.
        jitter_factor: Scale factor for the jitter that separates coincident points.
        spread_factor: Scale factor for the noise that visibly spreads points out.
        seed: Random seed for the jitter and spread. The same seed produces the same maps.
        gzip_point_files: Whether to gzip the CSV files of the three point maps.
    """

    state: str = "MA"
    directory_town: str = "Quillbury"
    directory_title: str = "Quillbury City Directory"
    directory_ad_ids: Sequence[str] = ("Quillbury1844",)
    town_aliases: Mapping[str, str] = field(
        default_factory=lambda: {"Fennelburgh": "Fennelburg"}
    )
    title_spellings: Mapping[str, str] = field(default_factory=TITLE_SPELLINGS.copy)
    main_titles: Sequence[str] = ("Dressmaker", "Mantuamaker", "Milliner", "Tailoress")
    known_ad_dates: Mapping[str, str] = field(
        default_factory=lambda: {"Quillbury1844": "1844"}
    )
    excluded_from_marriages: Sequence[str] = ("Ozias Plimvane",)
    excluded_from_street_map: Sequence[str] = (
        "Orrilla Thrupwick",
        "Zelinda Quarvell",
        "Huldah Brixmere",
    )
    excluded_from_state_map: Sequence[str] = ("Tarnhill",)
    keep_share: float = 0.02
    jitter_factor: float = 0.005
    spread_factor: float = 0.002
    seed: int = 0
    gzip_point_files: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.keep_share <= 1:
            raise ValueError(
                f"keep_share must lie between 0 and 1, not {self.keep_share}"
            )
        for attribute in fields(self):
            if attribute.type == Sequence[str] and isinstance(
                getattr(self, attribute.name), str
            ):
                raise ValueError(
                    f"{attribute.name} must be a list of texts, not a single one"
                )


DEFAULT_STUDY = Study()
