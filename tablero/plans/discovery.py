"""What the data holds that no metric uses yet: doubts that occur together, and the keys
of the app's event data."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from decimal import ROUND_CEILING, Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.text import strip_ws
from tablero.plans.surveys import valid_responses
from tablero.sources.tables import read_table

# Event data is parsed in Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_SUPPORT = 0.01
OPTION_CHARS = 3  # options are longer than this


def doubt_option_rules(responses: DataFrame, min_support: float = MIN_SUPPORT, survey: str = "fees") -> DataFrame:
    """Rules "who ticks these options also ticks that one", for sets of any size.

    A rule counts if at least two responses, and ``min_support`` of all, hold all its
    options.  Copies of a response count once; case and accents tell options apart."""
    options = F.filter(F.transform(F.split("q2", ","), strip_ws), lambda o: F.length(o) > OPTION_CHARS)
    baskets = (valid_responses(responses.filter(F.col("survey") == survey))
               .select("response_id", F.array_sort(F.array_distinct(options)).alias("items"))
               .filter(F.size("items") > 0).dropDuplicates(["response_id"]).select("items").cache())
    n = baskets.count()
    least = max(2, int((Decimal(str(min_support)) * n).to_integral_value(ROUND_CEILING)))
    # Half a response below the least count, so that rounding cannot lose a set.
    found = FPGrowth(minSupport=min((least - 0.5) / max(n, 1), 1.0), minConfidence=0.0).fit(baskets)
    rules = found.associationRules.filter(F.round(F.col("support") * n) >= least)
    return rules.select(F.array_sort("antecedent").alias("antecedente"), F.col("consequent")[0].alias("consecuente"),
                        F.round(F.col("support") * n).cast("bigint").alias("respuestas"), F.col("support").alias("soporte"),
                        F.col("confidence").alias("confianza"), "lift")


def doubt_option_rules_job(spark: SparkSession, root: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    return doubt_option_rules(read_table(spark, root, "survey_responses"), min_support)


KINDS = {dict: "objeto", list: "lista", str: "texto", bool: "booleano", int: "numero", float: "numero", type(None): "nulo"}


def _members(pairs: list[tuple]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("a key occurs twice")
    return members


def _no_number(name: str) -> None:
    raise ValueError(name)


def json_paths(text: str | None) -> set[tuple[str | None, str]]:
    """Key path and type of every value in a JSON text.

    List elements add ``[]`` to the path.  A blank text is ``vacio``; one that is not valid
    JSON, or repeats a key within an object, ``invalido``."""
    if text is None or not text.strip():
        return {(None, "vacio")}
    try:
        # As floats, integers can have any number of digits.
        top = json.loads(text, object_pairs_hook=_members, parse_constant=_no_number, parse_int=float, parse_float=float)
    except (ValueError, RecursionError):
        return {(None, "invalido")}
    found, waiting = set(), [((), top)]
    while waiting:
        path, value = waiting.pop()
        found.add((".".join(path), KINDS[type(value)]))
        if isinstance(value, dict):
            waiting += [((*path, k), v) for k, v in value.items()]
        elif isinstance(value, list):
            waiting += [((*path, "[]"), v) for v in value]
    return found


def event_data_profile(tracks: DataFrame) -> DataFrame:
    """Every key path of the event data per page path, with its types and how many rows
    have it.  Equal texts are counted first and parsed once."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(route, key, kind, n) for route, text, n in zip(batch["ruta"], batch["event_data"], batch["n"])
                    for key, kind in json_paths(text)]
            yield pd.DataFrame(rows, columns=["ruta", "clave", "tipo", "n"])
    texts = (tracks.groupBy(F.substring_index("path", "?", 1).alias("ruta"), "event_data")
             .agg(F.count("*").alias("n")))
    totals = texts.groupBy(F.col("ruta").alias("_ruta")).agg(F.sum("n").alias("total"))
    keys = texts.mapInPandas(parse, "ruta string, clave string, tipo string, n bigint").groupBy(
        "ruta", "clave", "tipo").agg(F.sum("n").alias("filas"))
    return keys.join(totals, F.col("ruta").eqNullSafe(F.col("_ruta"))).select(
        "ruta", "clave", "tipo", "filas", (100 * F.col("filas") / F.col("total")).alias("pct_filas"))


def event_data_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return event_data_profile(read_table(spark, root, "page_tracks", ["path", "event_data"]))
