"""Dominance reports over calculated_race_results.

Every report groups scored top-ten finishes and returns ``total_races`` (scored rows, not
starts), ``total_points`` (sum of ``calculated_points``) and ``avg_points`` (their mean).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ranking import rank_global, top_k_with_ties


def dominance(
    scored: DataFrame,
    key: str,
    min_rows: int,
    year_from: int | None = None,
    year_to: int | None = None,
) -> DataFrame:
    """Groups of ``key`` with at least ``min_rows`` scored rows, optionally within a season range."""
    df = scored
    if year_from is not None:
        df = df.filter(F.col("race_year") >= year_from)
    if year_to is not None:
        df = df.filter(F.col("race_year") <= year_to)
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("total_races"),
            F.sum("calculated_points").cast("long").alias("total_points"),
            F.avg("calculated_points").alias("avg_points"),
        )
        .filter(F.col("total_races") >= F.lit(min_rows))
    )


def _by_average(df: DataFrame) -> DataFrame:
    """Presentation order of the reports: average points, highest first."""
    return df.orderBy(F.col("avg_points").desc_nulls_last())


def dominant_drivers(scored: DataFrame, year_from: int | None = 2011, year_to: int | None = 2020, min_rows: int = 50) -> DataFrame:
    out = dominance(scored, "driver_name", min_rows, year_from, year_to)
    return _by_average(out.select("driver_name", "total_races", "total_points", "avg_points"))


def dominant_teams(scored: DataFrame, year_from: int | None = None, year_to: int | None = None, min_rows: int = 100) -> DataFrame:
    out = dominance(scored, "team_name", min_rows, year_from, year_to)
    return _by_average(out.select("team_name", "total_races", "total_points", "avg_points"))


def ranked(scored: DataFrame, key: str, min_rows: int, rank_col: str) -> DataFrame:
    """All-time groups with enough rows, ranked by average points (ties share a rank)."""
    groups = dominance(scored, key, min_rows)
    ranked_groups = rank_global(groups, "avg_points", descending=True, rank_col=rank_col)
    return _by_average(ranked_groups.select(key, "total_races", "total_points", "avg_points", rank_col))


def ranked_drivers(scored: DataFrame, min_rows: int = 50) -> DataFrame:
    return ranked(scored, "driver_name", min_rows, "driver_rank")


def ranked_teams(scored: DataFrame, min_rows: int = 100) -> DataFrame:
    return ranked(scored, "team_name", min_rows, "team_rank")


def trend(scored: DataFrame, key: str, k: int, min_rows: int) -> DataFrame:
    """Season-by-season figures of the groups ranked up to ``k`` (ties may add more)."""
    top = top_k_with_ties(dominance(scored, key, min_rows), "avg_points", k).select(key)
    rows = scored.filter(F.col(key).isNotNull()).join(top, key, "left_semi")
    return rows.groupBy("race_year", key).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("long").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )


def top_driver_trend(scored: DataFrame, k: int = 10, min_rows: int = 50) -> DataFrame:
    out = trend(scored, "driver_name", k, min_rows)
    return _by_average(out.select("race_year", "driver_name", "total_races", "total_points", "avg_points"))


def top_team_trend(scored: DataFrame, k: int = 5, min_rows: int = 100) -> DataFrame:
    out = trend(scored, "team_name", k, min_rows)
    return out.select("race_year", "team_name", "total_races", "total_points", "avg_points").orderBy(
        F.col("race_year").asc_nulls_first(), F.col("avg_points").desc_nulls_last()
    )


def _over_final_state(select: str) -> str:
    from pitwall.plans.presentation import FINAL_STATE_CTES_SQL

    return "WITH " + FINAL_STATE_CTES_SQL + select


_DOMINANCE = """
    SELECT {key}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
           avg(calculated_points) AS avg_points
    FROM calculated_final {where} GROUP BY {key} HAVING count(*) >= {min_rows}
"""

# Expected-result SQL (DuckDB) for the reports over the final calculated_race_results.
DOMINANT_DRIVERS_SQL = _over_final_state(_DOMINANCE.format(key="driver_name", where="WHERE race_year BETWEEN 2011 AND 2020", min_rows=50))
DOMINANT_TEAMS_SQL = _over_final_state(_DOMINANCE.format(key="team_name", where="", min_rows=100))
RANKED_DRIVERS_SQL = _over_final_state(
    "SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS driver_rank FROM ("
    + _DOMINANCE.format(key="driver_name", where="", min_rows=50) + ")"
)
RANKED_TEAMS_SQL = _over_final_state(
    "SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank FROM ("
    + _DOMINANCE.format(key="team_name", where="", min_rows=100) + ")"
)
_TREND = """
    SELECT race_year, {key}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
           avg(calculated_points) AS avg_points
    FROM calculated_final
    WHERE {key} IN (SELECT {key} FROM (
        SELECT {key}, rank() OVER (ORDER BY avg(calculated_points) DESC) AS r
        FROM calculated_final GROUP BY {key} HAVING count(*) >= {min_rows}) WHERE r <= {k})
    GROUP BY race_year, {key}
"""
TOP_DRIVER_TREND_SQL = _over_final_state(_TREND.format(key="driver_name", min_rows=50, k=10))
TOP_TEAM_TREND_SQL = _over_final_state(_TREND.format(key="team_name", min_rows=100, k=5))
