"""Warehouse table schemas and the three feeds that populate them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CHART_METHOD = "tag.getTopArtists"
"""API method that returns a tag's chart."""

OPEN_END_DATE = date(9999, 12, 31)
"""Expiration date of a version that has not been superseded."""

# The two values of ``last_known``.
CURRENT = "Yes"
SUPERSEDED = "No"

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DATE = DateType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RESPONSE_SCHEMA = _schema(
    response_id=_LONG,
    stats_date=_DATE,
    method=_TEXT,
    lookup_key=_TEXT,
    fetched_at=TimestampType(),
    body=_TEXT,
    error=_TEXT,
)
LANDED_SCHEMA = StructType(
    [
        *RESPONSE_SCHEMA,
        *_schema(asked_name=_TEXT, attempts=_INT, succeeded=BooleanType()),
    ]
)
"""A response plus the fetch job's metadata: the exact name requested, which the lookup key may not preserve, the attempt
count and the outcome. These columns are null for responses landed by other means."""

CHART_SCHEMA = _schema(
    stats_date=_DATE, tag=_TEXT, rank=_INT, name=_TEXT, url=_TEXT, mbid=_TEXT
)
SNAPSHOT_FILE_SCHEMA = _schema(
    file_path=_TEXT, tag=_TEXT, file_date=_DATE, content=_TEXT
)


@dataclass(frozen=True, eq=False, repr=False)
class Feed:
    """Configuration for one type of daily snapshot, used to parameterize the shared load logic."""

    kind: str
    method: str
    """API method called for each charted artist."""
    staging_schema: StructType
    dimension_schema: StructType
    fact_table: str
    fact_schema: StructType
    natural_key: tuple[str, str]
    """Staging columns that identify an entry within one day."""
    version_key: tuple[str, str]
    """Dimension columns that identify one version history."""
    entity_key: tuple[str, ...]
    """Dimension columns that map to one durable id. An artist has the same id across all its tags."""
    fact_key: tuple[str, str]
    """Fact columns that identify a row within one day."""
    counters: Mapping[str, str]
    """Cumulative counter columns, in tie-breaking order, mapped to their delta columns."""
    ranked: bool
    appearance_counter: str | None = None

    @property
    def is_child(self) -> bool:
        """Whether entries belong to an artist and therefore depend on that artist's id."""
        return "artist_id" in self.version_key

    @property
    def entity_id(self) -> str:
        return f"{self.kind}_id"

    @property
    def item(self) -> str:
        """The dimension column that distinguishes an artist's version histories: tag, track or album name."""
        return self.version_key[1]

    @property
    def measures(self) -> tuple[str, ...]:
        """The measure columns of a snapshot entry: the rank, if the feed is ranked, and the counters."""
        return ("rank", *self.counters) if self.ranked else tuple(self.counters)

    @property
    def staging_table(self) -> str:
        return f"staging_{self.kind}s_daily"

    @property
    def dimension_table(self) -> str:
        return f"dim_{self.kind}s"

    def __repr__(self) -> str:
        return f"Feed({self.kind})"


_RANK_FIELDS = dict(max_rank=_INT, current_rank=_INT)
_LISTENER_FIELDS = dict(listeners=_LONG, new_listeners=_LONG)
_PLAY_FIELDS = dict(playcount=_LONG, new_plays=_LONG)
_VALIDITY_FIELDS = dict(effective_date=_DATE, expiration_date=_DATE, last_known=_TEXT)
VALIDITY_COLUMNS = tuple(_VALIDITY_FIELDS)

ARTISTS = Feed(
    kind="artist",
    method="artist.getinfo",
    staging_schema=_schema(
        name=_TEXT,
        tag=_TEXT,
        listeners=_LONG,
        playcount=_LONG,
        rank=_INT,
        stats_date=_DATE,
    ),
    dimension_schema=_schema(
        id=_LONG,
        artist_id=_LONG,
        artist_name=_TEXT,
        artist_tag=_TEXT,
        **_RANK_FIELDS,
        **_LISTENER_FIELDS,
        **_PLAY_FIELDS,
        consecutive_times_in_top_50=_LONG,
        **_VALIDITY_FIELDS,
    ),
    fact_table="fact_artist_ranks",
    fact_schema=_schema(
        stats_date=_DATE,
        tag=_TEXT,
        artist_id=_LONG,
        rank=_INT,
        listeners=_LONG,
        playcount=_LONG,
    ),
    natural_key=("name", "tag"),
    version_key=("artist_name", "artist_tag"),
    entity_key=("artist_name",),
    fact_key=("artist_id", "tag"),
    counters={"playcount": "new_plays", "listeners": "new_listeners"},
    ranked=True,
    appearance_counter="consecutive_times_in_top_50",
)

TRACKS = Feed(
    kind="track",
    method="artist.gettoptracks",
    staging_schema=_schema(
        name=_TEXT,
        playcount=_LONG,
        listeners=_LONG,
        rank=_INT,
        stats_date=_DATE,
        artist=_TEXT,
    ),
    dimension_schema=_schema(
        id=_LONG,
        track_id=_LONG,
        artist_id=_LONG,
        track_name=_TEXT,
        **_RANK_FIELDS,
        **_LISTENER_FIELDS,
        **_PLAY_FIELDS,
        **_VALIDITY_FIELDS,
    ),
    fact_table="fact_tracks",
    fact_schema=_schema(
        stats_date=_DATE,
        track_id=_LONG,
        artist_id=_LONG,
        playcount=_LONG,
        listeners=_LONG,
        rank=_INT,
    ),
    natural_key=("artist", "name"),
    version_key=("artist_id", "track_name"),
    entity_key=("artist_id", "track_name"),
    fact_key=("track_id", "artist_id"),
    counters={"playcount": "new_plays", "listeners": "new_listeners"},
    ranked=True,
)

ALBUMS = Feed(
    kind="album",
    method="artist.gettopalbums",
    staging_schema=_schema(name=_TEXT, playcount=_LONG, stats_date=_DATE, artist=_TEXT),
    dimension_schema=_schema(
        id=_LONG,
        album_id=_LONG,
        artist_id=_LONG,
        album_name=_TEXT,
        **_PLAY_FIELDS,
        **_VALIDITY_FIELDS,
        is_active=BooleanType(),
    ),
    fact_table="fact_albums",
    fact_schema=_schema(
        stats_date=_DATE, album_id=_LONG, artist_id=_LONG, playcount=_LONG
    ),
    natural_key=("artist", "name"),
    version_key=("artist_id", "album_name"),
    entity_key=("artist_id", "album_name"),
    fact_key=("album_id", "artist_id"),
    counters={"playcount": "new_plays"},
    ranked=False,
)

CHILD_FEEDS = (TRACKS, ALBUMS)
FEEDS = (ARTISTS, *CHILD_FEEDS)
