"""The organisation and list tables, loaded from the feeds as their publishers send them.

Networks and memberships come as sheets of workbooks in ZIP archives, the hierarchy and the list
sizes as CSV files. Headers differ from one release to the next, and some repeat, so columns are
picked by their position.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecard.operators.organisation import build_organisation
from scorecard.sources.files import publish, read_csv, select_positions
from scorecard.sources.workbooks import read_workbook_sheets

#: The columns of each feed that the tables need.
NETWORKS = ("network_cd", "network_nm", "open_date", "close_date", "sub_area_cd", "sub_area_nm")
MEMBERSHIPS = ("practice_cd", "practice_nm", "network_cd", "start_rel", "end_rel")
HIERARCHY = ("sub_area_cd", "sub_area_nm", "area_cd", "area_nm", "region_cd", "region_nm")
SIZES = ("practice_cd", "patients")


def _in_order(columns: tuple[str, ...]) -> Mapping[int, str]:
    return dict(enumerate(columns))


@dataclass
class OrganisationFeeds:
    """Where the feeds lie, and the position (from 0) of each column in them."""

    workbooks: str
    hierarchy: str
    sizes: str
    networks_sheet: str = "networks"
    memberships_sheet: str = "memberships"
    networks_at: Mapping[int, str] = field(default_factory=lambda: _in_order(NETWORKS))
    memberships_at: Mapping[int, str] = field(default_factory=lambda: _in_order(MEMBERSHIPS))
    hierarchy_at: Mapping[int, str] = field(default_factory=lambda: _in_order(HIERARCHY))
    sizes_at: Mapping[int, str] = field(default_factory=lambda: _in_order(SIZES))


def _typed(df: DataFrame, kind: str, *columns: str) -> DataFrame:
    return df.withColumns({c: F.col(c).cast(kind) for c in columns})


def load_organisation(spark: SparkSession, feeds: OrganisationFeeds, as_of: int, target: str) -> tuple[DataFrame, DataFrame]:
    """Write the organisation on ``as_of`` and the list sizes to ``target``, and return both read back.

    Texts stay as they are sent; a date or number that can't be read is an error. Tables that
    ``target`` has already are replaced.
    """
    networks = read_workbook_sheets(spark, feeds.workbooks, feeds.networks_sheet, feeds.networks_at)
    memberships = read_workbook_sheets(spark, feeds.workbooks, feeds.memberships_sheet, feeds.memberships_at)
    hierarchy = select_positions(read_csv(spark, feeds.hierarchy, null_tokens=()), dict(feeds.hierarchy_at))
    sizes = select_positions(read_csv(spark, feeds.sizes, null_tokens=()), dict(feeds.sizes_at))
    organisation = build_organisation(
        _typed(networks, "int", "open_date", "close_date"), _typed(memberships, "int", "start_rel", "end_rel"), hierarchy, as_of
    )
    lists = _typed(sizes, "long", "patients").select("practice_cd", F.col("patients").alias("list_size"))
    return publish(organisation, f"{target}/organisation"), publish(lists, f"{target}/lists")


def with_list_sizes(organisation: DataFrame, lists: DataFrame) -> DataFrame:
    """Each row of the organisation with each list size of its practice; NULL without one."""
    return organisation.join(lists, "practice_cd", "left").select(*organisation.columns, "list_size")
