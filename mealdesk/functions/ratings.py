"""Parse customer ratings, which arrive in the feeds as free text."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Chat ratings <= UNHAPPY_CSAT count as unhappy; ratings >= SATISFIED_CSAT count as satisfied.
UNHAPPY_CSAT = 2
SATISFIED_CSAT = 4


def _parse_score(column: str, min_score: int, max_score: int) -> Column:
    text = col(column)
    is_valid = text.isin([str(score) for score in range(min_score, max_score + 1)])
    return when(is_valid, text.try_cast("int"))


def csat_score() -> Column:
    """Parse the CSAT rating as an integer if it is exactly '1' to '5'; ' 4' and '5.0' yield null."""
    return _parse_score("csat", 1, 5)


def nps_score() -> Column:
    """Parse the NPS response as an integer if it is exactly '0' to '10'; otherwise return null."""
    return _parse_score("nps", 0, 10)
