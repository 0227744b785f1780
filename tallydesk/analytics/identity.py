"""Identity resolution: cluster the agent ids that belong to one person, so KPIs can be combined across id changes."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, translate, trim

from tallydesk.operators.joins import join_summary
from tallydesk.storage.scratch import materialize


def identity_clusters(agent_history: DataFrame) -> DataFrame:
    """Return one row per agent id with its `person_id` (lowest id in the cluster) and `id_count` (cluster size).

    `agent_history` holds every observed (agent_id, email) pair. Ids that ever shared an email, ignoring ASCII case
    and surrounding spaces, belong to the same person. Matching is transitive.
    """
    normalized_email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    valid_agents = agent_history.filter("agent_id IS NOT NULL")
    agent_emails = (
        valid_agents.filter(col("email").contains("@"))
        .select("agent_id", normalized_email.alias("email"))
        .distinct()
    )
    # An edge from each id to the minimum id for its email yields the same components as edges between all pairs.
    min_ids = agent_emails.groupBy("email").agg(F.min("agent_id").alias("low"))
    edges = (
        join_summary(agent_emails, min_ids, "email")
        .selectExpr("agent_id AS high", "low")
        .filter("high != low")
    )

    components = connected_components(edges).selectExpr(
        "high AS agent_id", "low AS person_id"
    )
    id_mapping = (
        valid_agents.select("agent_id").distinct().join(components, "agent_id", "left")
    )
    members = id_mapping.withColumn("person_id", coalesce("person_id", "agent_id"))
    non_root_counts = components.groupBy("person_id").agg(count("*").alias("other_ids"))
    return join_summary(members, non_root_counts, "person_id", "left").selectExpr(
        "agent_id", "person_id", "coalesce(other_ids, 0) + 1 AS id_count"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (high, low), with high > low, until each node points only to its component's minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Path lengths halve on each iteration, and the edge count never grows. Neighbours are only
    aggregated to their minimum, so a high-degree node's edges are never collected in a single task.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_summary(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum node among them."""
    edges_with_min = join_summary(edges, _min_neighbours(edges), "high")
    return edges_with_min.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        bool_or("is_high").alias("links_down"), count("*").alias("degree")
    )
    return nodes.filter("links_down AND degree > 1").isEmpty()
