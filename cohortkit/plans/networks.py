"""Accountants connected through the organizations they serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.graph import bipartite_components
from cohortkit.sources.tables import Tables


def accountant_org_components(links: DataFrame) -> DataFrame:
    """Connected components of accountants sharing an organization through live links.

    Every accountant with a live link is a node, including those that share
    nothing (a component of one). ``component_id`` is the smallest accountant id
    of the component.
    """
    live = links.where(F.col("deleted_at").isNull()).select("accountant_id", "organization_id")
    return bipartite_components(live, "accountant_id", "organization_id")


def accountant_org_components_job(spark: SparkSession, root: str) -> DataFrame:
    return accountant_org_components(Tables(spark, root).accountant_organizations)
