"""Read feed tables from a source folder using their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import DOCUMENT, SOURCE_TABLES
from touchline.sources.files import Location
from touchline.sources.responses import read_responses


@dataclass(frozen=True)
class FeedTables:
    """Reader for a source folder that stores each table as ``<name>.parquet``.

    Either document table may instead be a ``<name>.json`` folder of raw responses, using the
    layout described in :mod:`touchline.sources.responses`.
    """

    spark: SparkSession
    folder: str

    def location(self, table_name: str) -> Location:
        """Return the location of the given table."""
        root = Location(self.spark, self.folder)
        json_folder = root / f"{table_name}.json"
        return (
            json_folder
            if SOURCE_TABLES[table_name] == DOCUMENT and json_folder.exists()
            else root / f"{table_name}.parquet"
        )

    def read(self, table_name: str) -> DataFrame:
        """Read the given table."""
        path = self.location(table_name).path
        if path.endswith(".json"):
            return read_responses(self.spark, path)
        return self.spark.read.schema(SOURCE_TABLES[table_name]).parquet(path)

    @property
    def snapshot_docs(self) -> DataFrame:
        """Responses from the snapshot feed, which lists a league's players, positions and clubs."""
        return self.read("snapshot_docs")

    @property
    def fixture_docs(self) -> DataFrame:
        """Responses from the fixture feed, which lists a league's matches."""
        return self.read("fixture_docs")

    @property
    def element_types(self) -> DataFrame:
        """Lookup table of player positions."""
        return self.read("element_types")

    @property
    def teams(self) -> DataFrame:
        """Clubs across all leagues."""
        return self.read("teams")

    @property
    def players(self) -> DataFrame:
        """Players across all leagues, flattened but not cleaned."""
        return self.read("players")

    @property
    def fixtures(self) -> DataFrame:
        """Matches across all leagues, flattened but not cleaned."""
        return self.read("fixtures")

    @property
    def player_pulls(self) -> DataFrame:
        """Player records from every fetch. May contain duplicates."""
        return self.read("player_pulls")

    @property
    def fixture_pulls(self) -> DataFrame:
        """New or changed match records from every fetch. May contain duplicates."""
        return self.read("fixture_pulls")

    @property
    def squad_requests(self) -> DataFrame:
        """Squad request parameters. May contain duplicates."""
        return self.read("squad_requests")

    @property
    def entrants(self) -> DataFrame:
        """Participants in the fantasy game."""
        return self.read("entrants")

    @property
    def entrant_picks(self) -> DataFrame:
        """Players selected for each entrant's squad. May contain duplicates."""
        return self.read("entrant_picks")
