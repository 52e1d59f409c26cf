"""Building the lake: the catalog half, the log half and the whole rebuild.

Every table is written as a committed snapshot (``sources.lake``).  The log
half reads the song and artist dimensions back from the lake, so it can run
later, in another session, from the written tables.  A rebuild records an
input fingerprint in each table's manifest; started again on the same input
it skips tables already committed for that input and rewrites the others
into the same snapshot folders, replacing files a stopped run left behind.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempolake import schemas
from tempolake.functions.paths import matches_glob
from tempolake.plans import star
from tempolake.sources.lake import Lake

CATALOG_TABLES = ["dim_song", "dim_artist"]
ACTIVITY_TABLES = ["dim_user", "dim_time", "fact_songplay"]
ALL_TABLES = CATALOG_TABLES + ACTIVITY_TABLES

# File patterns of the smoke build: one catalog prefix and one log day.
SUBSET_CATALOG_GLOB = "song_data/A/A/[A-Z]/*.json"
SUBSET_LOG_GLOB = "log_data/2018/11/2018-11-13-events-*.json"


def _write_all(
    lake: Lake,
    builders: Sequence[tuple[str, Callable[[], DataFrame]]],
    layout: str,
    fingerprint: str | None,
    kind: str,
    on_commit: Callable[[str], None] | None,
) -> list[str]:
    parts = schemas.LAYOUTS[layout]
    written = []
    for table, build in builders:
        if fingerprint is not None:
            m = lake.manifest(table)
            if m and m.get("fingerprint") == fingerprint and m.get("layout") == layout:
                written.append(table)
                continue
        snapshot = f"{layout}-{fingerprint}" if fingerprint else None
        lake.write(
            table,
            build(),
            parts[table],
            snapshot=snapshot,
            extra={"layout": layout, "fingerprint": fingerprint, "build": kind},
            many_folders=parts[table] != schemas.LAYOUTS["compact"][table],
        )
        written.append(table)
        if on_commit is not None:
            on_commit(table)
    return written


def load_catalog_dimensions(
    lake: Lake,
    catalog: DataFrame,
    layout: str = "compact",
    fingerprint: str | None = None,
    on_commit: Callable[[str], None] | None = None,
) -> list[str]:
    """Write dim_song and dim_artist from the catalog."""
    return _write_all(
        lake,
        [("dim_song", lambda: star.dim_song(catalog)), ("dim_artist", lambda: star.dim_artist(catalog))],
        layout,
        fingerprint,
        "full",
        on_commit,
    )


def load_activity_tables(
    lake: Lake,
    log: DataFrame,
    layout: str = "compact",
    fingerprint: str | None = None,
    on_commit: Callable[[str], None] | None = None,
    songs: DataFrame | None = None,
    artists: DataFrame | None = None,
) -> list[str]:
    """Write dim_user, dim_time and fact_songplay, matching plays against the catalog dimensions.

    The dimensions default to the ones committed in the lake.
    """

    def fact() -> DataFrame:
        s = songs if songs is not None else lake.read("dim_song")
        a = artists if artists is not None else lake.read("dim_artist")
        return star.fact_songplay(log, s, a)

    return _write_all(
        lake,
        [
            ("dim_user", lambda: star.dim_user(log)),
            ("dim_time", lambda: star.dim_time(log)),
            ("fact_songplay", fact),
        ],
        layout,
        fingerprint,
        "full",
        on_commit,
    )


def rebuild_lake(
    lake: Lake,
    catalog: DataFrame,
    log: DataFrame,
    layout: str = "compact",
    fingerprint: str | None = None,
    on_commit: Callable[[str], None] | None = None,
) -> list[str]:
    """Rebuild all five tables: the catalog half, then the log half from the written dimensions."""
    done = load_catalog_dimensions(lake, catalog, layout, fingerprint, on_commit)
    return done + load_activity_tables(lake, log, layout, fingerprint, on_commit)


def subset_inputs(catalog: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The smoke build's inputs: one catalog prefix and the log files of one day."""
    return (
        catalog.where(matches_glob("src_path", SUBSET_CATALOG_GLOB)),
        log.where(matches_glob("src_path", SUBSET_LOG_GLOB)),
    )


def rebuild_lake_subset(lake: Lake, catalog: DataFrame, log: DataFrame) -> list[str]:
    """Smoke rebuild with the variant dimension rules over the subset inputs.

    The destination is the caller's; it refuses a root that holds a full build.
    """
    for t in ALL_TABLES:
        m = lake.manifest(t)
        if m is not None and m.get("build") != "subset":
            raise ValueError(f"{lake.root} holds a full build ({t}); give the smoke build its own destination")
    cat, lg = subset_inputs(catalog, log)
    if cat.isEmpty() and lg.isEmpty():
        raise ValueError(f"no input matches {SUBSET_CATALOG_GLOB} or {SUBSET_LOG_GLOB}")
    songs = star.dim_song(cat)
    artists = star.dim_artist_variants(cat)
    builders = [
        ("dim_song", lambda: songs),
        ("dim_artist", lambda: artists),
        ("dim_user", lambda: star.dim_user_variants(lg)),
        ("dim_time", lambda: star.dim_time(lg)),
        ("fact_songplay", lambda: star.fact_songplay(lg, lake.read("dim_song"), lake.read("dim_artist"), artists_distinct=False)),
    ]
    return _write_all(lake, builders, "compact", None, "subset", None)


def fact_month(fact: DataFrame, year: int, month: int) -> DataFrame:
    return fact.where((F.col("year") == year) & (F.col("month") == month))
