"""Classification rules used by the customer-experience metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablero.functions.text import fold_text

# Effort classes as the report names them.
FACIL, NEUTRO, DIFICIL, UNCLASSIFIED = "Facil", "Neutro", "Dificil", "Sin clasificar"

# NPS classes.
PROMOTOR, NEUTRO_NPS, DETRACTOR = "Promotor", "Neutro", "Detractor"


def ces_class(answer: Column) -> Column:
    """Effort class of an answer label, by substring on the folded text.

    The first match wins: 'nem' (as in 'nem difícil nem fácil') is neutral,
    then 'dificil'/'dificl', then 'facil'/'facl'.  Negation is ignored on
    purpose, and NULL or empty answers are unclassified."""
    folded = fold_text(answer)
    return (F.when(folded.contains("nem"), F.lit(NEUTRO))
            .when(folded.contains("dificil") | folded.contains("dificl"), F.lit(DIFICIL))
            .when(folded.contains("facil") | folded.contains("facl"), F.lit(FACIL))
            .otherwise(F.lit(UNCLASSIFIED)))


def is_promoter(score: Column) -> Column:
    return F.coalesce(score >= 9, F.lit(False))


def is_neutral(score: Column) -> Column:
    return F.coalesce((score >= 7) & (score < 9), F.lit(False))


def is_detractor(score: Column) -> Column:
    """Anything below 7, and a NULL score, detracts."""
    return ~is_promoter(score) & ~is_neutral(score)
