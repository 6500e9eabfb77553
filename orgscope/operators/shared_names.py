"""Accounts linked by forks: those that have at least two repository names in common of which one of them has a fork."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgscope.operators.components import connected_components
from orgscope.session import materialize

#: Names of an account under whose pairs it meets others first.
FIRST_NAMES = 8

#: Members of the largest group that accounts outside of it are compared with, for each name: forked or not, in turn.
MEMBERS_COMPARED = (16, 128)


def _links_under_pairs(held: DataFrame) -> DataFrame:
    """Links between accounts that meet under a pair of names, enough to connect all that belong together.

    An account that forked both names is linked with every other one of the pair. Without any, those that forked
    only the first are linked with those that forked only the second. Either way one hub a side does, so the
    accounts of a pair are never paired with each other.
    """
    other = held.select("org", F.col("name").alias("second"), F.col("fork").alias("second_fork"))
    both = held.select("org", F.col("name").alias("first"), F.col("fork").alias("first_fork")).join(other, "org").where("first < second")
    both = materialize(both, "name-pairs")
    hub = lambda condition, name: F.min(F.when(F.expr(condition), F.col("org"))).alias(name)
    hubs = both.groupBy("first", "second").agg(
        hub("first_fork AND second_fork", "of_all"),
        hub("first_fork AND NOT second_fork", "of_second"),
        hub("second_fork AND NOT first_fork", "of_first"),
    )
    hubs = hubs.where("of_all IS NOT NULL OR (of_first IS NOT NULL AND of_second IS NOT NULL)")
    across = F.when(F.col("first_fork"), F.col("of_first")).when(F.col("second_fork"), F.col("of_second"))
    linked = both.join(hubs, ["first", "second"]).select(F.col("org").alias("a"), F.coalesce("of_all", across).alias("b"))
    return linked.where("a <> b").distinct()


def _links_by_scan(ours: DataFrame, others: DataFrame) -> DataFrame:
    """Links of the accounts of ``ours`` with those of ``others``, found by counting the names that they have in common."""
    ours = ours.select(F.col("org").alias("a"), "name", F.col("fork").alias("our_fork"))
    common = ours.join(others.select("org", "name", "fork"), "name").where("a <> org AND (fork OR our_fork)")
    return common.groupBy("a", F.col("org").alias("b")).count().where("count > 1").select("a", "b")


def _links_by_cost(held: DataFrame, costs: DataFrame) -> DataFrame:
    """Links that connect all accounts, each of which meets others under its pairs of names or is compared, whichever costs less.

    A link is found if either of its accounts is compared, or both meet.
    """
    meeting = held.join(costs.where("pairs <= compared").select("org"), "org", "left_semi")
    compared = held.join(costs.where("pairs > compared").select("org"), "org", "left_semi")
    return _links_under_pairs(meeting).unionByName(_links_by_scan(compared, held))


def shared_name_links(catalog: DataFrame) -> DataFrame:
    """Links (a, b) that connect all accounts with two or more names in common, each with a fork on either side.

    Most accounts have very many links, of which one to a large group is enough. So accounts meet under pairs of
    their most forked names first. Those left outside of the largest group are compared with its members that have
    the most names, a few for each name and then more, until they are linked with one. Links within the group add
    nothing any more; only accounts still outside of it are compared with all others.
    """
    named = catalog.where("name IS NOT NULL AND fork IS NOT NULL").groupBy("org", "name").agg(F.max("fork").alias("fork"))
    shared = named.groupBy("name").agg(F.count("*").alias("holders"), F.count_if("fork").alias("forkers")).where("holders > 1 AND forkers > 0")
    names = F.count("*").over(Window.partitionBy("org"))
    held = materialize(named.join(shared, "name").withColumn("names", names).where("names > 1"), "shared-names")
    cost = [F.expr("count(*) * (count(*) - 1) / 2").alias("pairs"), F.expr("sum(if(fork, holders, forkers))").alias("compared")]
    costs = materialize(held.groupBy("org").agg(*cost), "link-costs")

    most_forked = F.row_number().over(Window.partitionBy("org").orderBy(F.desc("forkers"), "name"))
    first = held.withColumn("place", most_forked).where(F.col("place") <= FIRST_NAMES)
    links = materialize(_links_under_pairs(first), "name-links")
    groups = materialize(connected_components(links), "name-groups")
    largest = groups.groupBy("component").count().orderBy(F.desc("count"), "component").first()
    if largest is None:
        return _links_by_cost(held, costs)
    inside = groups.where(F.col("component") == largest["component"]).select(F.col("id").alias("org"))
    outside = materialize(held.join(inside, "org", "left_anti"), "names-outside")
    largest_first = F.row_number().over(Window.partitionBy("name", "fork").orderBy(F.desc("names"), "org"))
    for members in MEMBERS_COMPARED:
        hubs = held.join(inside, "org", "left_semi").withColumn("place", largest_first).where(F.col("place") <= members)
        joined = materialize(_links_by_scan(outside, hubs).select("a").distinct(), "joined-accounts")
        links = links.unionByName(joined.select("a", F.lit(largest["component"]).alias("b")))
        outside = materialize(outside.join(joined.withColumnRenamed("a", "org"), "org", "left_anti"), "names-outside")

    by_scan = outside.agg(F.expr("coalesce(sum(if(fork, holders, forkers)), 0)")).first()[0]
    by_cost = costs.agg(F.expr("coalesce(sum(least(pairs, compared)), 0)")).first()[0]
    return links.unionByName(_links_by_scan(outside, held) if by_scan <= by_cost else _links_by_cost(held, costs))


def account_groups(catalog: DataFrame) -> DataFrame:
    """Every account of the catalog with the smallest one of its group, itself if it has no links, and the group's size."""
    groups = connected_components(shared_name_links(catalog)).withColumnRenamed("id", "org")
    every = catalog.select("org").distinct().join(groups, "org", "left").select("org", F.coalesce("component", "org").alias("component"))
    sizes = every.groupBy("component").agg(F.count("*").alias("size"))
    return every.join(sizes, "component").select("org", "component", "size")
