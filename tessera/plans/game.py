"""Cooperate/defect matches: validating logged moves and scoring them.

A decision log holds one row per round of five-round matches between a human
player (``a``) and a house bot (``b``). Moves arrive as typed text, so a move
is normalised (stripped, upper-cased) and only ``C`` (cooperate) and ``NC``
(defect) are valid. Rows with the same ``(match_id, round_no)`` are repeated
deliveries of one round and count once.

Every operator partitions by ``match_id`` (a match has at most five rounds),
so a bot that plays most matches or a prolific player never concentrates work
in one task; the player leaderboard aggregates per match first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import strip_text
from tessera.operators.ordering import competition_rank
from tessera.sources import read_table
from tessera.sources.tables import run_dir, write_table

VALID_MOVES = ("C", "NC")

# Points (a, b) for each pair of moves (a's move, b's move).
PAYOFFS = (
    ("C", "C", 3, 3),
    ("C", "NC", 1, 2),
    ("NC", "C", 2, 1),
    ("NC", "NC", 0, 0),
)

ROUND_KEY = ["match_id", "round_no"]


def normalise_move(c: Column | str) -> Column:
    """Stripped, upper-cased move."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(strip_text(col))


def is_valid_move(c: Column | str) -> Column:
    """True for C or NC after normalisation; NULL and other text are invalid (never NULL)."""
    return F.coalesce(normalise_move(c).isin(list(VALID_MOVES)), F.lit(False))


def payoff_table(spark: SparkSession) -> DataFrame:
    """The four-row payoff table."""
    return spark.createDataFrame(list(PAYOFFS), "choice_a string, choice_b string, points_a int, points_b int")


def distinct_rounds(rounds: DataFrame) -> DataFrame:
    """One row per logged round; repeated deliveries are identical, so any copy will do."""
    return rounds.dropDuplicates(ROUND_KEY)


def classify_rounds(rounds: DataFrame) -> DataFrame:
    """Distinct rounds with ``valid_a``, ``valid_b`` flags."""
    return distinct_rounds(rounds).withColumns(
        {"valid_a": is_valid_move("choice_a"), "valid_b": is_valid_move("choice_b")}
    )


def quarantined_rounds(rounds: DataFrame) -> DataFrame:
    """Distinct rounds with an invalid move and the reason."""
    c = classify_rounds(rounds)
    reason = (
        F.when(~F.col("valid_a") & ~F.col("valid_b"), F.lit("invalid_both"))
        .when(~F.col("valid_a"), F.lit("invalid_a"))
        .otherwise(F.lit("invalid_b"))
    )
    return c.where(~(F.col("valid_a") & F.col("valid_b"))).select(
        "match_id", "round_no", "choice_a", "choice_b", reason.alias("reason")
    )


def valid_rounds(rounds: DataFrame) -> DataFrame:
    """Distinct rounds with both moves valid, moves normalised."""
    c = classify_rounds(rounds).where(F.col("valid_a") & F.col("valid_b"))
    return c.drop("valid_a", "valid_b").withColumns(
        {"choice_a": normalise_move("choice_a"), "choice_b": normalise_move("choice_b")}
    )


def score_rounds(valid: DataFrame) -> DataFrame:
    """Attach both players' points from the payoff table (a four-row broadcast)."""
    pay = F.broadcast(payoff_table(valid.sparkSession))
    return valid.join(pay, ["choice_a", "choice_b"], "inner")


def round_scores(rounds: DataFrame) -> DataFrame:
    """Every valid distinct round with normalised moves and both players' points."""
    return score_rounds(valid_rounds(rounds)).select(
        "match_id", "round_no", "choice_a", "choice_b", "points_a", "points_b"
    )


def running_totals(scored: DataFrame) -> DataFrame:
    """Cumulative points of both players through each valid round of a match."""
    w = Window.partitionBy("match_id").orderBy("round_no").rowsBetween(Window.unboundedPreceding, 0)
    return scored.select(
        "match_id",
        "round_no",
        F.sum("points_a").over(w).cast("bigint").alias("total_a"),
        F.sum("points_b").over(w).cast("bigint").alias("total_b"),
    )


def leader(a: Column, b: Column) -> Column:
    return F.when(a > b, F.lit("a")).when(a < b, F.lit("b")).otherwise(F.lit("tie"))


def match_standings(scored: DataFrame) -> DataFrame:
    """Leader after each valid round and the leader at the match's last valid round."""
    totals = running_totals(scored).withColumn("leader", leader(F.col("total_a"), F.col("total_b")))
    last = Window.partitionBy("match_id")
    return totals.withColumn("final_result", F.max_by("leader", "round_no").over(last))


def match_results(scored: DataFrame) -> DataFrame:
    """Per match: valid rounds, final totals and the winner."""
    per_match = scored.groupBy("match_id").agg(
        F.first("player_a").alias("player_a"),
        F.count(F.lit(1)).alias("rounds"),
        F.sum("points_a").cast("bigint").alias("total_a"),
        F.sum("points_b").cast("bigint").alias("total_b"),
    )
    return per_match.withColumn("final_result", leader(F.col("total_a"), F.col("total_b")))


def player_leaderboard(rounds: DataFrame) -> DataFrame:
    """Human players ranked by points over all their matches (ties share a rank)."""
    results = match_results(score_rounds(valid_rounds(rounds)))
    players = results.groupBy("player_a").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("total_a").cast("bigint").alias("points"),
        F.count_if(F.col("final_result") == "a").alias("wins"),
    )
    return competition_rank(players, "points", "rank", descending=True)


# --- jobs over a folder of raw tables -------------------------------------------------


def _rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "game_rounds")


def move_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write valid and quarantined rounds to separate tables; return the quarantine."""
    rounds = _rounds(spark, base_dir)
    folder = run_dir(spark, "game")
    write_table(valid_rounds(rounds), f"{folder}/valid_rounds")
    return write_table(quarantined_rounds(rounds), f"{folder}/quarantined_rounds")


def round_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points of every valid round; rounds with an invalid move are written to a table of their own."""
    rounds = _rounds(spark, base_dir)
    write_table(quarantined_rounds(rounds), run_dir(spark, "game", "quarantined_rounds"))
    return round_scores(rounds)


def running_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_totals(score_rounds(valid_rounds(_rounds(spark, base_dir))))


def match_standings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_standings(score_rounds(valid_rounds(_rounds(spark, base_dir))))


def player_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return player_leaderboard(_rounds(spark, base_dir))


# --- DuckDB statements of the same results --------------------------------------------

_DUCK_MOVE = r"upper(regexp_replace({c}, '^\s+|\s+$', '', 'g'))"
_DUCK_VALID_ROUNDS = f"""
  SELECT match_id, round_no, any_value(player_a) AS player_a,
         {_DUCK_MOVE.format(c='any_value(choice_a)')} AS choice_a,
         {_DUCK_MOVE.format(c='any_value(choice_b)')} AS choice_b
  FROM game_rounds GROUP BY match_id, round_no
"""
_DUCK_PAYOFFS = "(VALUES " + ", ".join(f"('{a}', '{b}', {pa}, {pb})" for a, b, pa, pb in PAYOFFS) + \
    ") AS pay(choice_a, choice_b, points_a, points_b)"
_DUCK_SCORED = f"""
  SELECT v.match_id, v.round_no, v.player_a, v.choice_a, v.choice_b,
         CAST(pay.points_a AS INTEGER) AS points_a, CAST(pay.points_b AS INTEGER) AS points_b
  FROM ({_DUCK_VALID_ROUNDS}) v JOIN {_DUCK_PAYOFFS}
    ON v.choice_a = pay.choice_a AND v.choice_b = pay.choice_b
"""

GAME_ROUND_SCORES_SQL = f"""
SELECT match_id, round_no, choice_a, choice_b, points_a, points_b FROM ({_DUCK_SCORED})
"""

GAME_MOVE_VALIDATION_SQL = f"""
SELECT match_id, round_no, choice_a, choice_b,
  CASE WHEN NOT va AND NOT vb THEN 'invalid_both' WHEN NOT va THEN 'invalid_a' ELSE 'invalid_b' END AS reason
FROM (
  SELECT match_id, round_no, any_value(choice_a) AS choice_a, any_value(choice_b) AS choice_b,
         coalesce({_DUCK_MOVE.format(c='any_value(choice_a)')} IN ('C', 'NC'), false) AS va,
         coalesce({_DUCK_MOVE.format(c='any_value(choice_b)')} IN ('C', 'NC'), false) AS vb
  FROM game_rounds GROUP BY match_id, round_no
) WHERE NOT (va AND vb)
"""

GAME_RUNNING_TOTALS_SQL = f"""
SELECT match_id, round_no,
  CAST(sum(points_a) OVER w AS BIGINT) AS total_a, CAST(sum(points_b) OVER w AS BIGINT) AS total_b
FROM ({_DUCK_SCORED})
WINDOW w AS (PARTITION BY match_id ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

GAME_MATCH_STANDINGS_SQL = f"""
SELECT match_id, round_no, total_a, total_b, leader,
       arg_max(leader, round_no) OVER (PARTITION BY match_id) AS final_result
FROM (
  SELECT *, CASE WHEN total_a > total_b THEN 'a' WHEN total_a < total_b THEN 'b' ELSE 'tie' END AS leader
  FROM ({GAME_RUNNING_TOTALS_SQL})
)
"""

GAME_STANDINGS_STREAM_SQL = f"""
SELECT match_id, CAST(count(*) AS BIGINT) AS rounds, CAST(sum(points_a) AS BIGINT) AS total_a,
       CAST(sum(points_b) AS BIGINT) AS total_b,
       CASE WHEN sum(points_a) > sum(points_b) THEN 'a' WHEN sum(points_a) < sum(points_b) THEN 'b'
            ELSE 'tie' END AS final_result
FROM ({_DUCK_SCORED}) GROUP BY match_id
"""

GAME_PLAYER_LEADERBOARD_SQL = f"""
SELECT player_a, matches, points, wins, CAST(rank() OVER (ORDER BY points DESC) AS INTEGER) AS rank
FROM (
  SELECT player_a, CAST(count(*) AS BIGINT) AS matches, CAST(sum(ta) AS BIGINT) AS points,
         CAST(count(*) FILTER (WHERE ta > tb) AS BIGINT) AS wins
  FROM (SELECT match_id, any_value(player_a) AS player_a, sum(points_a) AS ta, sum(points_b) AS tb
        FROM ({_DUCK_SCORED}) GROUP BY match_id)
  GROUP BY player_a
)
"""


def reply_patterns(rounds: DataFrame) -> DataFrame:
    """How often each human player cooperates right after the bot cooperated, and after it defected.

    A reply follows a valid round with the number just before; after a lost or invalid round there is none.
    """
    match = Window.partitionBy("match_id").orderBy("round_no")
    replies = (
        valid_rounds(rounds)
        .select(
            "player_a",
            F.col("choice_a").alias("reply"),
            (F.col("round_no") - F.lag("round_no").over(match)).alias("gap"),
            F.lag("choice_b").over(match).alias("bot"),
        )
        .where("gap = 1")
    )
    cooperates = (F.col("reply") == "C").cast("int")
    return replies.groupBy("player_a").agg(
        F.count_if(F.col("bot") == "C").alias("after_cooperate"),
        F.count_if(F.col("bot") == "NC").alias("after_defect"),
        F.avg(F.when(F.col("bot") == "C", cooperates)).alias("cooperate_after_cooperate"),
        F.avg(F.when(F.col("bot") == "NC", cooperates)).alias("cooperate_after_defect"),
    )


def reply_patterns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reply_patterns(_rounds(spark, base_dir))


GAME_REPLY_PATTERNS_SQL = """
WITH v AS (SELECT DISTINCT match_id, round_no, player_a, upper(trim(choice_a)) AS a, upper(trim(choice_b)) AS b FROM game_rounds
           WHERE upper(trim(choice_a)) IN ('C', 'NC') AND upper(trim(choice_b)) IN ('C', 'NC'))
SELECT r.player_a, count(*) FILTER (p.b = 'C') AS after_cooperate, count(*) FILTER (p.b = 'NC') AS after_defect,
  avg((r.a = 'C')::INT) FILTER (p.b = 'C') AS cooperate_after_cooperate,
  avg((r.a = 'C')::INT) FILTER (p.b = 'NC') AS cooperate_after_defect
FROM v r JOIN v p ON p.match_id = r.match_id AND p.round_no = r.round_no - 1 GROUP BY r.player_a
"""
