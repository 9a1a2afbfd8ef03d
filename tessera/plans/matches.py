"""League results from ``::``-delimited text lines: loading, validation, standings and season figures."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import digits_only, labeled, to_double
from tessera.operators.aggregate import count_where, top_k
from tessera.operators.quality import split_by_problem
from tessera.session import table_path
from tessera.sources.files import read_lines, read_parquet, read_table, split_delimited, write_parquet
from tessera.sources.stored import replace_table

MATCH_LINES = "match_lines"
DELIMITER = "::"
MATCH_FIELDS = (
    "match_id",
    "season",
    "matchday",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "match_date",
    "match_ts",
)
# The two clubs that play in every league.
TEAM = "Union Arenal"
TEAMS = ("Union Arenal", "Deportivo Castrillo")


def read_match_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the results file as one row per line of text."""
    return read_lines(spark, path)


def read_match_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw result lines of ``folder``."""
    return read_table(spark, folder, MATCH_LINES)


def load_matches(lines: DataFrame) -> DataFrame:
    """Split each line into the nine text fields; only the last field is trimmed."""
    return split_delimited(lines, DELIMITER, MATCH_FIELDS)


def schedule(matches: DataFrame) -> DataFrame:
    """Season and matchday of every match with the label ``Name: <season>``."""
    return matches.select("season", "matchday", labeled("Name: ", "season").alias("label"))


def best_away_season(matches: DataFrame, team: str = TEAM) -> DataFrame:
    """The season in which ``team`` scored the most away goals (one row, or none)."""
    away = matches.where(F.col("away_team") == F.lit(team))
    per_season = away.groupBy("season").agg(F.sum(to_double("away_goals")).alias("goals"))
    return top_k(per_season.select("goals", "season"), 1, [F.col("goals").desc_nulls_last(), F.col("season").asc()])


def seasons_played(matches: DataFrame, teams: Sequence[str] = TEAMS) -> DataFrame:
    """Distinct seasons with a home match, per listed team in list order (0 when none).

    One pass: a conditional distinct count per team, then one row per team.
    """
    counts = matches.where(F.col("home_team").isin(list(teams))).agg(
        *[
            F.count_distinct(F.when(F.col("home_team") == F.lit(t), F.col("season"))).alias(f"_n{i}")
            for i, t in enumerate(teams)
        ]
    )
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("_i"), F.lit(t).alias("team"), F.col(f"_n{i}").alias("seasons"))
            for i, t in enumerate(teams)
        ]
    )
    return counts.select(F.inline(rows)).orderBy("_i").select("team", "seasons")


def match_problems(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into ``(passing, failing)``; failing lines name their first problem.

    ``short`` under nine fields (an empty line included), ``long`` over nine, ``bad_goals``
    when either score is not made of digits only.
    """
    parts = F.split(F.col("value"), DELIMITER, -1)
    checks = [
        ("short", F.size(parts) < len(MATCH_FIELDS)),
        ("long", F.size(parts) > len(MATCH_FIELDS)),
        ("bad_goals", ~digits_only(F.get(parts, 5)) | ~digits_only(F.get(parts, 6))),
    ]
    return split_by_problem(lines.select("value"), checks)


def valid_matches(matches: DataFrame) -> DataFrame:
    """Matches with all nine fields and digit-only scores, identical rows counted once."""
    complete = matches.where(
        F.col("match_ts").isNotNull() & digits_only("home_goals") & digits_only("away_goals")
    )
    return complete.select(*MATCH_FIELDS).distinct()


def league_table(valid: DataFrame) -> DataFrame:
    """Standings per season: played, won, drawn, lost, goals, points and position."""
    hg = F.col("home_goals").try_cast("bigint")
    ag = F.col("away_goals").try_cast("bigint")
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), hg.alias("gf"), ag.alias("ga")),
        F.struct(F.col("away_team").alias("team"), ag.alias("gf"), hg.alias("ga")),
    )
    per_side = valid.select("season", F.inline(sides))
    table = per_side.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        count_where(F.col("gf") > F.col("ga")).alias("won"),
        count_where(F.col("gf") == F.col("ga")).alias("drawn"),
        count_where(F.col("gf") < F.col("ga")).alias("lost"),
        F.sum("gf").alias("goals_for"),
        F.sum("ga").alias("goals_against"),
    )
    table = table.withColumn("points", F.col("won") * 3 + F.col("drawn"))
    order = [
        F.col("points").desc(),
        (F.col("goals_for") - F.col("goals_against")).desc(),
        F.col("goals_for").desc(),
        F.col("team").asc(),
    ]
    ranked = table.withColumn("position", F.row_number().over(Window.partitionBy("season").orderBy(*order)))
    return ranked.select(
        "season", "team", "played", "won", "drawn", "lost", "goals_for", "goals_against", "points", "position"
    )


def season_outcomes(valid: DataFrame) -> DataFrame:
    """Per season: matches, home wins, draws, away wins and goals per match."""
    hg = F.col("home_goals").try_cast("bigint")
    ag = F.col("away_goals").try_cast("bigint")
    per_season = valid.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"),
        count_where(hg > ag).alias("home_wins"),
        count_where(hg == ag).alias("draws"),
        count_where(hg < ag).alias("away_wins"),
        F.sum(hg + ag).alias("_goals"),
    )
    return per_season.select(
        "season", "matches", "home_wins", "draws", "away_wins",
        (F.col("_goals") / F.col("matches")).alias("goals_per_match"),
    ).orderBy("season")


def head_to_head(valid: DataFrame) -> DataFrame:
    """Per season and pair of teams (in name order): matches, wins of each side, draws and goals."""
    hg = F.col("home_goals").try_cast("bigint")
    ag = F.col("away_goals").try_cast("bigint")
    first_is_home = F.col("home_team") <= F.col("away_team")
    paired = valid.select(
        "season",
        F.least("home_team", "away_team").alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
        F.when(first_is_home, hg).otherwise(ag).alias("goals_a"),
        F.when(first_is_home, ag).otherwise(hg).alias("goals_b"),
    )
    return paired.groupBy("season", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        count_where(F.col("goals_a") > F.col("goals_b")).alias("wins_a"),
        count_where(F.col("goals_a") < F.col("goals_b")).alias("wins_b"),
        count_where(F.col("goals_a") == F.col("goals_b")).alias("draws"),
        F.sum("goals_a").alias("goals_a"),
        F.sum("goals_b").alias("goals_b"),
    )


# ---------------------------------------------------------------------------- jobs


def team_strength(valid: DataFrame) -> DataFrame:
    """Per season: the strength of every team and the home advantage, in goals.

    They explain the goal differences best by least squares, with a penalty on the squared
    strengths that keeps the answer unique. Matches are added up per pair of teams first, so a season's
    equations grow with its teams only.
    """
    difference = F.col("home_goals").cast("double") - F.col("away_goals").cast("double")
    pairs = valid.groupBy("season", "home_team", "away_team").agg(
        F.count(F.lit(1)).alias("n"), F.sum(difference).alias("difference")
    )
    return pairs.groupBy("season").applyInPandas(
        _season_strength, "season string, team string, matches bigint, strength double, home_advantage double"
    )


def _season_strength(pairs: pd.DataFrame) -> pd.DataFrame:
    """Solve the normal equations of one season; the last unknown is the home advantage."""
    teams, number = np.unique(np.concatenate([pairs["home_team"], pairs["away_team"]]).astype(str), return_inverse=True)
    home, away = number[: len(pairs)], number[len(pairs) :]
    sides = np.zeros((len(pairs), len(teams) + 1))
    rows = np.arange(len(pairs))
    sides[rows, home] += 1
    sides[rows, away] -= 1
    sides[:, -1] = 1
    n = pairs["n"].to_numpy()
    penalty = np.diag([1.0] * len(teams) + [0.0])
    solved = np.linalg.solve(sides.T @ (sides * n[:, None]) + penalty, sides.T @ pairs["difference"].to_numpy())
    apart = home != away
    matches = np.bincount(home, n, len(teams)) + np.bincount(away[apart], n[apart], len(teams))
    return pd.DataFrame(
        {
            "season": pairs["season"].iloc[0],
            "team": teams,
            "matches": matches.astype(np.int64),
            "strength": solved[:-1],
            "home_advantage": solved[-1],
        }
    )


def load_job(spark: SparkSession, folder: str, view: str = "matches") -> DataFrame:
    """The nine-column match table, registered as a session view for SQL."""
    matches = load_matches(read_match_lines(spark, folder))
    matches.createOrReplaceTempView(view)
    return matches


def schedule_job(spark: SparkSession, folder: str) -> DataFrame:
    """Season, matchday and label of every match."""
    return schedule(load_matches(read_match_lines(spark, folder)))


def best_away_season_job(spark: SparkSession, folder: str) -> DataFrame:
    """The best away season of the default team."""
    return best_away_season(load_matches(read_match_lines(spark, folder)))


def seasons_played_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seasons with a home match for the two default teams."""
    return seasons_played(load_matches(read_match_lines(spark, folder)))


def league_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """League standings per season."""
    return league_table(valid_matches(load_matches(read_match_lines(spark, folder))))


def outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Season outcome figures."""
    return season_outcomes(valid_matches(load_matches(read_match_lines(spark, folder))))


def team_strength_job(spark: SparkSession, folder: str) -> DataFrame:
    """Team strengths and home advantage per season."""
    return team_strength(valid_matches(load_matches(read_match_lines(spark, folder))))


def head_to_head_job(spark: SparkSession, folder: str) -> DataFrame:
    """Head-to-head records per season."""
    return head_to_head(valid_matches(load_matches(read_match_lines(spark, folder))))


def bad_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of lines that cannot give a valid match, written as a table and read back."""
    _, failing = match_problems(read_match_lines(spark, folder))
    path = replace_table(spark, table_path(spark, folder, "match_quarantine"), lambda path: write_parquet(failing, path))
    return read_parquet(spark, path)
