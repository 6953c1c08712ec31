"""Directory layout for job output."""

from dataclasses import dataclass


@dataclass(frozen=True)
class OutputLayout:
    """Paths of the folders under an output root."""

    root: str

    @property
    def raw(self) -> str:
        """Unmodified source files, in one folder per city."""
        return f"{self.root}/raw"

    @property
    def landing(self) -> str:
        """Source records as Parquet, and the progress markers of each full load."""
        return f"{self.root}/landing"

    @property
    def tables(self) -> str:
        """The landed tables of one snapshot, used as the data folder for named queries."""
        return f"{self.root}/tables"

    @property
    def processed(self) -> str:
        """Cleaned and enriched CSV files for each city."""
        return f"{self.root}/processed"

    @property
    def warehouse(self) -> str:
        """The four tables of the star schema."""
        return f"{self.root}/warehouse"

    @property
    def profiles(self) -> str:
        """One JSON data quality report per dataset."""
        return f"{self.root}/profiles"

    @property
    def runs(self) -> str:
        """One JSON record per load run."""
        return f"{self.root}/runs"

    @property
    def updated(self) -> str:
        """Incrementally updated tables, in one folder per job."""
        return f"{self.root}/updated"

    @property
    def streams(self) -> str:
        """Checkpoints and output tables of each streaming job."""
        return f"{self.root}/streams"
