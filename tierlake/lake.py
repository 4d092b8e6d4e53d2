"""Data lake layout and dataset path resolution."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

Zone = Literal["raw", "silver", "gold"]

YEAR_COLUMN = "load_year"


@dataclass(frozen=True)
class Lake:
    """The root URI of each zone, on any file system that Spark can access.

    Each year of a dataset has its own directory. With the default ``year_folder``, the dataset root can be read
    as one table partitioned by ``load_year``; pass ``"{year}"`` if directories are named by year alone.
    """

    raw: str
    silver: str
    gold: str
    year_folder: str = YEAR_COLUMN + "={year}"

    @classmethod
    def under(cls, root: str) -> Lake:
        """Create a lake whose three zones are subdirectories of ``root``."""
        root = root.rstrip("/")
        return cls(f"{root}/raw", f"{root}/silver", f"{root}/gold")

    def path(self, zone: Zone, dataset: str, year: int | None = None) -> str:
        """Return the path of a dataset, or of one of its year partitions."""
        roots = {"raw": self.raw, "silver": self.silver, "gold": self.gold}
        if zone not in roots:
            raise ValueError(
                f"unknown zone {zone!r}; expected one of {', '.join(roots)}"
            )
        if {"", ".", ".."} & set(dataset.split("/")):
            raise ValueError(
                f"{dataset!r} does not name a folder inside the {zone} zone"
            )
        dataset_path = f"{roots[zone].rstrip('/')}/{dataset}"
        return (
            dataset_path
            if year is None
            else f"{dataset_path}/{self.year_folder.format(year=int(year))}"
        )

    def quarantine(self, dataset: str, year: int | None = None) -> str:
        """Return the path for records rejected while loading the silver dataset."""
        return self.path("silver", f"{dataset}_quarantine", year)
