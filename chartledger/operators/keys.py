"""Look up durable ids by name and assign ids to new names.

Earlier loads may have assigned several ids to one name. Lookups always use the smallest to avoid join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.rows import union_by_name
from chartledger.model import ARTISTS, Feed
from chartledger.operators.ordering import NumberedRows, number_rows
from chartledger.runtime.parallelism import is_broadcastable, skew_join
from chartledger.runtime.scratch import materialize

# Number of salt buckets used to spread one artist's titles across tasks during a lookup.
_LANES = 256


def get_artist_aliases(artist_versions: DataFrame) -> DataFrame:
    """Return the distinct non-null (``artist_id``, ``artist_name``) pairs."""
    return artist_versions.select("artist_id", "artist_name").dropna().distinct()


def get_canonical_artist_names(artist_versions: DataFrame) -> DataFrame:
    """Return the lexicographically smallest ``artist_name`` for each ``artist_id``."""
    return artist_versions.groupBy("artist_id").agg(
        F.min("artist_name").alias("artist_name")
    )


def get_stored_ids(feed: Feed, versions: DataFrame) -> DataFrame:
    """Return the smallest durable id per artist name, or per artist id and title."""
    named = versions.dropna(subset=list(feed.entity_key))
    return named.groupBy(*feed.entity_key).agg(
        F.min(feed.entity_id).alias(feed.entity_id)
    )


def get_max_ids(feed: Feed, versions: DataFrame) -> DataFrame:
    """Return one row with ``last_id`` and ``last_entity_id``. For an empty dimension, the next ids are 1 and 0."""
    last_id = F.zeroifnull(F.max("id"))
    last_entity_id = F.coalesce(F.max(feed.entity_id), F.lit(-1))
    return versions.agg(
        last_id.alias("last_id"), last_entity_id.alias("last_entity_id")
    )


def get_stored_artist_registry(artist_versions: DataFrame) -> DataFrame:
    """Return the registry that :func:`register_artists` would produce with no staged artists."""
    return get_stored_ids(ARTISTS, artist_versions).withColumn(
        "known_from", F.lit(None).cast("date")
    )


def get_artist_arrivals(
    artist_versions: DataFrame, artist_staging: DataFrame
) -> DataFrame:
    """Return one row per stored or staged ``artist_name``.

    Stored names have an ``artist_id``. New names have ``known_from``, the date of their first null-free staging row.
    """
    stored = artist_versions.select("artist_name", "artist_id").dropna()
    staged = artist_staging.dropna().select(
        F.col("name").alias("artist_name"), "stats_date"
    )
    return (
        union_by_name([stored, staged])
        .groupBy("artist_name")
        .agg(
            F.min("artist_id").alias("artist_id"),
            F.when(F.min("artist_id").isNull(), F.min("stats_date")).alias(
                "known_from"
            ),
        )
    )


def register_artists(
    artist_versions: DataFrame,
    artist_staging: DataFrame,
    last_artist_id: int,
    reserved_ids: DataFrame | None = None,
) -> NumberedRows:
    """Build the artist registry by assigning ids to the new names in :func:`get_artist_arrivals`.

    Reserved ids take precedence. The remaining names get new ids in order of first-seen date and name.
    """
    arrivals = get_artist_arrivals(artist_versions, artist_staging)
    if reserved_ids is not None:
        arrivals = with_reserved_ids(ARTISTS, arrivals, reserved_ids)
    return fill_missing_ids(
        materialize(arrivals),
        "artist_id",
        ["known_from", "artist_name"],
        last_artist_id,
    )


def with_reserved_ids(
    feed: Feed, entities: DataFrame, reserved_ids: DataFrame
) -> DataFrame:
    """Fill null durable ids from ``reserved_ids`` where available. Expects distinct entities."""
    joined = entities.join(
        reserved_ids.withColumnRenamed(feed.entity_id, "reserved"),
        list(feed.entity_key),
        "left",
    )
    return joined.withColumn(
        feed.entity_id, F.coalesce(feed.entity_id, "reserved")
    ).drop("reserved")


def fill_missing_ids(
    entities: DataFrame, id_column: str, order_by: list[str], last_id: int
) -> NumberedRows:
    """Fill nulls in ``id_column`` with sequential ids after ``last_id``, in the given order."""
    assigned = number_rows(
        entities.filter(F.col(id_column).isNull()), order_by, id_column, last_id
    )
    return NumberedRows(
        entities.filter(F.col(id_column).isNotNull()).unionByName(assigned.rows),
        assigned.last,
    )


def with_artist_ids(child_staging: DataFrame, artist_registry: DataFrame) -> DataFrame:
    """Add ``artist_id`` to staged tracks or albums. It is null if the artist is unknown as of the row's date."""
    joined = skew_join(
        child_staging,
        artist_registry.withColumnRenamed("artist_name", "artist"),
        "artist",
        "left",
    )
    predates_artist = F.col("stats_date") < F.col("known_from")
    return joined.withColumn(
        "artist_id", F.when(predates_artist, None).otherwise(F.col("artist_id"))
    ).drop("known_from")


def filter_unknown_artist_rows(
    child_staging: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return staged rows whose artist is not in :func:`get_artist_arrivals` as of their date, with ``known_from``.

    Only the affected artists are joined back. They are counted and broadcast if few enough. Otherwise the join key
    is salted with a hash of the title, so an artist with many titles is spread across tasks.
    """
    first_seen = child_staging.groupBy("artist").agg(
        F.min("stats_date").alias("stats_date")
    )
    arrivals = artists.select(
        F.col("artist_name").alias("artist"), "known_from", F.lit(True).alias("arrives")
    )
    predates_artist = F.col("stats_date") < F.col("known_from")
    unknown = first_seen.join(arrivals, "artist", "left").filter(
        F.col("arrives").isNull() | predates_artist
    )
    unknown = materialize(unknown.select("artist", "known_from"))
    if is_broadcastable(unknown):
        joined = child_staging.join(F.broadcast(unknown), "artist")
    else:
        salted = child_staging.withColumn(
            "lane", F.pmod(F.xxhash64("name"), F.lit(_LANES))
        )
        joined = salted.join(
            salted.select("artist", "lane").distinct().join(unknown, "artist"),
            ["artist", "lane"],
        )
    return joined.filter(F.col("known_from").isNull() | predates_artist).select(
        *child_staging.columns, "known_from"
    )


def get_natural_keys(
    feed: Feed, versions: DataFrame, artist_versions: DataFrame
) -> DataFrame:
    """Map the natural keys of stored tracks or albums to ids, flagging keys with several mappings as ``ambiguous``."""
    items = versions.select(
        "artist_id",
        F.col(feed.item).alias("item_name"),
        F.col(feed.entity_id).alias("item_id"),
    )
    mappings = skew_join(
        items.dropna().distinct(), get_artist_aliases(artist_versions), "artist_id"
    )
    natural_key = ["artist_name", "item_name"]
    ambiguous_keys = mappings.groupBy(natural_key).count().filter("count > 1")
    return skew_join(mappings, ambiguous_keys, natural_key, "left").select(
        F.lit(feed.kind).alias("kind"),
        *natural_key,
        "artist_id",
        "item_id",
        F.col("count").isNotNull().alias("ambiguous"),
    )


def assign_ids(
    feed: Feed, staging: DataFrame, versions: DataFrame, artist_versions: DataFrame
) -> DataFrame:
    """Assign a durable id to every staged track or album, whether or not its artist is known.

    A title stored under any of its artist's ids keeps its smallest id. New titles are numbered after the highest stored
    id in order of ``first_seen``, artist and title, so staging a later date never changes an id.
    """
    id_column = feed.entity_id
    stored_ids = (
        get_stored_ids(feed, versions)
        .transform(skew_join, get_artist_aliases(artist_versions), "artist_id")
        .select(
            F.col("artist_name").alias("artist"),
            F.col(feed.item).alias("name"),
            id_column,
        )
    )
    entities = (
        union_by_name([staging.select("artist", "name", "stats_date"), stored_ids])
        .groupBy("artist", "name")
        .agg(F.min(id_column).alias(id_column), F.min("stats_date").alias("first_seen"))
        .filter(F.col("first_seen").isNotNull())
        .withColumn("is_new", F.col(id_column).isNull())
    )
    last_id = get_max_ids(feed, versions).first().last_entity_id
    return fill_missing_ids(
        materialize(entities), id_column, ["first_seen", "artist", "name"], last_id
    ).rows
