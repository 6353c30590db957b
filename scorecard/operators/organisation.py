"""Organisation as of the report date: networks, their practices, ancestors and list sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecard.runtime import bounded_broadcast

ORGANISATION_COLUMNS = (
    "last_update",
    "region_cd",
    "region_nm",
    "area_cd",
    "area_nm",
    "sub_area_cd",
    "sub_area_nm",
    "network_cd",
    "network_nm",
    "practice_cd",
    "practice_nm",
)
NETWORK_LEVEL_COLUMNS = ORGANISATION_COLUMNS[:9]


def active_networks(networks: DataFrame, as_of: int) -> DataFrame:
    """Networks not closed before ``as_of`` (a NULL close is open; the opening date is ignored)."""
    close = F.col("close_date")
    return networks.where(close.isNull() | (close >= as_of))


def active_memberships(memberships: DataFrame, as_of: int) -> DataFrame:
    """Membership rows valid on ``as_of``; both bounds inclusive, a NULL end open."""
    end = F.col("end_rel")
    return memberships.where((F.col("start_rel") <= as_of) & (end.isNull() | (end >= as_of)))


def group_members(networks: DataFrame, memberships: DataFrame, as_of: int) -> DataFrame:
    """Active networks with each active membership row. A network without members keeps one
    row with NULL practice columns; repeated membership rows stay repeated."""
    nets = active_networks(networks, as_of).select("sub_area_cd", "sub_area_nm", "network_cd", "network_nm")
    mems = active_memberships(memberships, as_of).select("network_cd", "practice_cd", "practice_nm")
    return nets.join(mems, "network_cd", "left").select(
        "sub_area_cd", "sub_area_nm", "network_cd", "network_nm", "practice_cd", "practice_nm"
    )


def hierarchy_lookup(org_lookup: DataFrame) -> DataFrame:
    """Distinct sub-area rows with their area and region (one per place in the raw lookup)."""
    return org_lookup.select(
        "sub_area_cd",
        F.col("sub_area_nm").alias("lookup_sub_area_nm"),
        "area_cd",
        "area_nm",
        "region_cd",
        "region_nm",
    ).distinct()


def latest_start(memberships: DataFrame) -> int | None:
    """The last membership start over all membership rows: the organisation feed's date."""
    return memberships.agg(F.max("start_rel").cast("int").alias("v")).first()["v"]


def build_organisation(
    networks: DataFrame, memberships: DataFrame, org_lookup: DataFrame, as_of: int
) -> DataFrame:
    """Active networks x active practices with ancestors. The sub-area name stays the
    network's own text; area and region come from the lookup (NULL when absent)."""
    members = group_members(networks, memberships, as_of)
    hier = bounded_broadcast(hierarchy_lookup(org_lookup), org_lookup)
    stamp = latest_start(memberships)
    return members.join(hier, "sub_area_cd", "left").select(
        F.lit(stamp).cast("int").alias("last_update"), *ORGANISATION_COLUMNS[1:]
    )


def build_list(networks: DataFrame, memberships: DataFrame, list_sizes: DataFrame, as_of: int) -> DataFrame:
    """Every active membership row with each list size row of its practice (any sex, age)."""
    members = group_members(networks, memberships, as_of)
    sizes = list_sizes.select("practice_cd", F.col("patients").cast("long").alias("list_size"))
    stamp = list_sizes.agg(F.max("extract_date").alias("v")).first()["v"]
    return members.join(sizes, "practice_cd", "left").select(
        F.lit(stamp).cast("string").alias("last_update"),
        "sub_area_cd",
        "sub_area_nm",
        "network_cd",
        "network_nm",
        "practice_cd",
        "practice_nm",
        "list_size",
    )


def active_entities(networks: DataFrame, memberships: DataFrame, as_of: int) -> DataFrame:
    """Networks and membership rows valid on ``as_of`` as one table with a ``kind`` column."""
    nets = active_networks(networks, as_of).select(
        F.lit("network").alias("kind"), "network_cd", F.lit(None).cast("string").alias("practice_cd")
    )
    mems = active_memberships(memberships, as_of).select(
        F.lit("membership").alias("kind"), "network_cd", "practice_cd"
    )
    return nets.unionByName(mems)


def organisation_dimension(org: DataFrame) -> DataFrame:
    """Distinct network-level rows of the organisation."""
    return org.select(*NETWORK_LEVEL_COLUMNS).distinct()


def practice_mapping_dimension(org: DataFrame) -> DataFrame:
    """Distinct practice-level rows of the organisation."""
    return org.select(*ORGANISATION_COLUMNS).distinct()
