"""Team analytics: rosters, member activity, and player transfers between teams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from playtally.functions.clock import to_micros
from playtally.functions.columns import total
from playtally.functions.money import cents_to_euros
from playtally.functions.periods import month_key, month_start
from playtally.operators.facts import latest_valid_sessions, valid_purchases
from playtally.operators.frames import union_by_name
from playtally.operators.graph import connected_components, page_rank
from playtally.operators.intervals import OPEN_END, label_points
from playtally.operators.joins import lookup_join
from playtally.operators.running import with_preceding_aggregates
from playtally.sources.scratch import materialize


def team_rosters(teams: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each team's current and former member counts, its leader, and an over-capacity flag."""
    is_current = isnull("left_at_utc")
    leader_membership_id = when(
        is_current & (col("is_leader") == 1), col("membership_id")
    )
    rosters = (
        memberships.groupBy("team_id", "player_id")
        .agg(
            bool_or(is_current).alias("is_member"),
            F.min(leader_membership_id).alias("leading_stay"),
        )
        .groupBy("team_id")
        .agg(
            count_if("is_member").alias("members"),
            count_if(~col("is_member")).alias("former_members"),
            min_by("player_id", "leading_stay").alias("leader_id"),
        )
    )
    return (
        teams.join(rosters, "team_id", "left")
        .fillna(0, ["members", "former_members"])
        .selectExpr(
            "team_id",
            "tier_level",
            "max_members",
            "disbanded_at_utc IS NOT NULL AS disbanded",
            "members",
            "former_members",
            "leader_id",
            "members > max_members AS over_capacity",
        )
    )


def team_monthly_activity(
    memberships: DataFrame, sessions: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Aggregate sessions, active players and revenue by team and month.

    Each fact is attributed to the player's team at event time. If memberships overlap, the latest joined is used.
    """
    membership_intervals = memberships.select(
        "player_id",
        to_micros("joined_at_utc").alias("start"),
        coalesce(to_micros("left_at_utc"), lit(OPEN_END)).alias("end"),
        struct("joined_at_utc", "membership_id", "team_id").alias("label"),
    )
    session_facts = latest_valid_sessions(sessions).selectExpr(
        "player_id", "session_id", "session_start_utc AS at"
    )
    purchase_facts = valid_purchases(purchases).withColumnRenamed(
        "purchase_time_utc", "at"
    )
    facts = (
        union_by_name([session_facts, purchase_facts])
        .withColumns({"tick": to_micros("at"), "month_start": month_start("at")})
        .drop("at")
    )
    return (
        label_points(facts, membership_intervals, "player_id")
        .groupBy(
            col("label.team_id").alias("team_id"),
            month_key("month_start").alias("month"),
        )
        .agg(
            count("session_id").alias("session_count"),
            count_distinct(when(isnotnull("session_id"), col("player_id"))).alias(
                "active_players"
            ),
            cents_to_euros(F.sum("price_eur")).alias("revenue_eur"),
        )
    )


def _valid_memberships(
    memberships: DataFrame, teams: DataFrame, *columns: str
) -> DataFrame:
    """Return distinct (`player_id`, `team_id`, `columns`) rows for memberships that reference an existing team."""
    distinct_memberships = memberships.select(
        "player_id", "team_id", *columns
    ).distinct()
    return materialize(
        lookup_join(
            distinct_memberships,
            teams.select("team_id"),
            "team_id",
            "left_semi",
            skewed_like=memberships,
        )
    )


def team_networks(teams: DataFrame, memberships: DataFrame) -> DataFrame:
    """Assign each team to a network: its connected component in the graph of teams linked by shared players.

    Linking each of a player's teams to the one with the lowest ID yields the same components as linking all pairs.
    """
    valid_memberships = _valid_memberships(memberships, teams)
    min_team_by_player = valid_memberships.groupBy("player_id").agg(
        F.min("team_id").alias("home")
    )
    edges = lookup_join(valid_memberships, min_team_by_player, "player_id").selectExpr(
        "team_id AS source", "home AS target"
    )
    components = connected_components(edges).withColumnRenamed("node", "team_id")

    player_counts = min_team_by_player.groupBy(col("home").alias("team_id")).agg(
        count("*").alias("residents")
    )
    network_assignments = materialize(
        teams.join(components, "team_id", "left")
        .join(player_counts, "team_id", "left")
        .select(
            "team_id", coalesce("component", "team_id").alias("network_id"), "residents"
        )
    )
    network_sizes = network_assignments.groupBy("network_id").agg(
        count("*").alias("network_teams"), total("residents").alias("network_players")
    )
    return lookup_join(network_assignments, network_sizes, "network_id").select(
        "team_id", *network_sizes.columns
    )


def team_transfers(teams: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count transfers (`weight`) from each `source` team to each `target` team, based on consecutive memberships."""
    order_columns = ["joined_at_utc", "membership_id"]
    valid_memberships = _valid_memberships(memberships, teams, *order_columns)
    with_previous = with_preceding_aggregates(
        valid_memberships,
        ["player_id"],
        order_columns,
        maxima={"previous": struct(*order_columns, "team_id")},
    )
    transfers = with_previous.selectExpr(
        "previous.team_id AS source", "team_id AS target"
    ).filter("source <> target")
    return transfers.groupBy("source", "target").agg(count("*").alias("weight"))


def team_transfer_rank(teams: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each team's inbound and outbound transfer counts and its PageRank score in the transfer graph."""
    transfers = materialize(team_transfers(teams, memberships))
    metric_dfs = [
        page_rank(teams.selectExpr("team_id AS node"), transfers).withColumnRenamed(
            "node", "team_id"
        ),
        transfers.selectExpr("target AS team_id", "weight AS arrived"),
        transfers.selectExpr("source AS team_id", "weight AS departed"),
    ]
    return (
        union_by_name(metric_dfs)
        .groupBy("team_id")
        .agg(
            total("arrived").alias("transfers_in"),
            total("departed").alias("transfers_out"),
            F.max("score").alias("score"),
        )
    )
