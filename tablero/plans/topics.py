"""Doubts left in the surveys' free-text and multiple-choice questions, and
the themes they fall into.

Doubt texts: for text surveys the stripped doubt answer when longer than 5
characters; for the multiple-choice survey each stripped option (longer than
3) of a stripped answer longer than 2, plus the stripped "other" text when
longer than 5.  Lengths count code points; stripping removes outer Unicode
white space.  Repeated responses give repeated texts.

Themes come either from a model trained on hand-labelled examples (Spark ML,
trained and applied on the executors), from unsupervised k-means over the
texts, or from replies of an external text model stored in ``theme_replies``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (IDF, HashingTF, IndexToString, Normalizer,
                                RegexTokenizer, StopWordsRemover, StringIndexer)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablero.functions.dates import in_days
from tablero.functions.json import is_one_json_value
from tablero.functions.text import ascii_fold, strip_ws
from tablero.operators.relational import rank_within, with_share, with_share_of_many
from tablero.period import Period
from tablero.plans import DEFAULT_MONTH
from tablero.plans.surveys import SURVEYS, SurveySpec, doubts_mode, month_responses, role, survey_names
from tablero.session import path_exists, scratch_path
from tablero.sources.tables import read_table

# Minimum lengths (exclusive) of kept doubt texts.
MIN_TEXT, MIN_CHOICE_CELL, MIN_CHOICE = 5, 2, 3
SAMPLE_SIZE = 300
TOP_TERMS = 20
MIN_TERM = 3

NO_ROWS_NOTE = "Sin respuestas en el periodo"
NO_TEXT_NOTE = "Sin respuestas de texto"

THEMES = ["tarifas", "prazos", "impostos", "simulador", "planos", "outros"]


def _texts_of_row(specs: Sequence[SurveySpec]) -> Column:
    """Array of (source, position, text) structs for one response row."""
    mode = doubts_mode(specs)
    doubts = strip_ws(role("doubts", specs))
    other = strip_ws(role("other", specs))
    parts = F.split(doubts, ",")
    choices = F.transform(parts, lambda x, i: F.struct(
        F.lit("choice").alias("source"), i.alias("position"), strip_ws(x).alias("text")))
    choices = F.when((mode == "multichoice") & (F.length(doubts) > MIN_CHOICE_CELL),
                     F.filter(choices, lambda s: F.length(s["text"]) > MIN_CHOICE))
    text = F.when((mode == "text") & (F.length(doubts) > MIN_TEXT), F.array(F.struct(
        F.lit("text").alias("source"), F.lit(0).alias("position"), doubts.alias("text"))))
    other_text = F.when(F.length(other) > MIN_TEXT, F.array(F.struct(
        F.lit("other").alias("source"), F.lit(0).alias("position"), other.alias("text"))))
    empty = F.array().cast("array<struct<source:string,position:int,text:string>>")
    return F.concat(F.coalesce(choices, empty), F.coalesce(text, empty),
                    F.coalesce(other_text, empty))


def doubt_texts_of(valid: DataFrame, specs: Sequence[SurveySpec] = SURVEYS) -> DataFrame:
    """One row per doubt text of already-validated responses (keeps start_ts)."""
    return valid.select("survey", "response_id", "start_ts",
                        F.inline(_texts_of_row(specs)))


def doubt_texts(responses: DataFrame, period: Period | str,
                specs: Sequence[SurveySpec] = SURVEYS) -> DataFrame:
    return doubt_texts_of(month_responses(responses, period), specs).select(
        "survey", "response_id", "source", "position", "text")


def doubt_volume(responses: DataFrame, period: Period | str,
                 specs: Sequence[SurveySpec] = SURVEYS) -> DataFrame:
    """Per configured survey: number of doubt texts in the month, the report's
    card when no theme labeller is available."""
    names = survey_names(specs)
    valid = month_responses(responses.filter(F.col("survey").isin(names)), period)
    # At most one row per configured survey, so broadcasting it is bounded.
    per_survey = valid.select("survey", F.size(_texts_of_row(specs)).alias("k")).groupBy(
        "survey").agg(F.count(F.lit(1)).alias("_rows"), F.sum("k").alias("_texts"))
    spine = responses.sparkSession.createDataFrame([(n,) for n in names], "survey string")
    j = spine.join(F.broadcast(per_survey), "survey", "left")
    n = F.coalesce(F.col("_texts"), F.lit(0)).cast("long")
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    return j.select("survey", n.alias("respuestas"),
                    F.when(n > 0, F.lit(100.0)).alias("pct_total"),
                    F.when(rows == 0, F.lit(NO_ROWS_NOTE)).when(n == 0, F.lit(NO_TEXT_NOTE))
                    .alias("nota"))


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                    salt_col: Column, buckets: int = 64, out: str = "rank") -> DataFrame:
    """First ``n`` rows per group in ``order`` without sorting a whole hot
    group in one task: rank inside ``buckets`` salted sub-groups first (each
    keeps at most ``n``), then rank the survivors, at most ``buckets * n``
    per group.  The global first ``n`` always survive the first cut."""
    salted = df.withColumn("_salt", F.pmod(salt_col, F.lit(buckets)))
    first = rank_within(salted, [*by, "_salt"], order, "_r").filter(F.col("_r") <= n)
    return rank_within(first.drop("_r", "_salt"), by, order, out).filter(F.col(out) <= n)


def doubt_sample_per_survey(responses: DataFrame, period: Period | str, n: int = SAMPLE_SIZE,
                            specs: Sequence[SurveySpec] = SURVEYS) -> DataFrame:
    """The first ``n`` doubt texts of each survey in a fixed order: choices and
    free texts before "other" texts, then start time, response id, position."""
    texts = doubt_texts_of(month_responses(responses, period), specs)
    order = [F.when(F.col("source") == "other", 1).otherwise(0), F.col("start_ts"),
             F.col("response_id"), F.col("position")]
    salt = F.xxhash64("response_id", "position", "source")
    ranked = top_n_per_group(texts, ["survey"], order, n, salt)
    return ranked.select("survey", F.col("rank").cast("int").alias("rank"), "response_id",
                         "source", F.col("position").cast("int").alias("position"), "text")


def doubt_term_frequencies(responses: DataFrame, period: Period | str, top: int = TOP_TERMS,
                           specs: Sequence[SurveySpec] = SURVEYS) -> DataFrame:
    """Per survey, the ``top`` folded terms (runs of a-z0-9, 3+ characters)
    by mentions, with the number of texts holding each.

    A text's terms are sorted, so that the first of equal ones stands for the
    text: both counts then come from one aggregation that combines before it
    shuffles."""
    texts = doubt_texts_of(month_responses(responses, period), specs)
    terms = F.filter(F.regexp_extract_all(F.lower(ascii_fold(F.col("text"))),
                                          F.lit("[a-z0-9]+"), 0),
                     lambda t: F.length(t) >= MIN_TERM)
    # Each term, and whether it is the first of its kind in the text.
    marked = F.transform("terms", lambda t, i: F.struct(
        t.alias("term"), (~t.eqNullSafe(F.get("terms", i - 1))).alias("first")))
    counts = (texts.select("survey", F.array_sort(terms).alias("terms"))
              .select("survey", F.inline(marked)).groupBy("survey", "term")
              .agg(F.count(F.lit(1)).alias("menciones"), F.count_if("first").alias("textos")))
    ranked = top_n_per_group(counts, ["survey"], [F.col("menciones").desc(), F.col("term")],
                             top, F.xxhash64("term"))
    return ranked.select("survey", F.col("rank").cast("int").alias("rank"), "term",
                         "menciones", "textos")


def multichoice_option_counts(responses: DataFrame, period: Period | str,
                              survey: str = "fees") -> DataFrame:
    spec = next(s for s in SURVEYS if s.name == survey)
    texts = doubt_texts(responses.filter(F.col("survey") == survey), period, [spec])
    mentions = texts.filter(F.col("source") == "choice")
    per_resp = mentions.groupBy(F.col("text").alias("opcion"), "response_id").agg(
        F.count(F.lit(1)).alias("k"))
    counts = per_resp.groupBy("opcion").agg(F.sum("k").alias("menciones"),
                                            F.count(F.lit(1)).alias("respondentes"))
    return with_share_of_many(counts, "menciones", "pct_menciones", dp=1).select(
        "opcion", "menciones", "pct_menciones", "respondentes")


# Replies of an external text model.

REPLY_SCHEMA = "struct<a:array<struct<categoria:string,cantidad:bigint,porcentaje:double>>>"
RAW_SCHEMA = "struct<a:array<string>>"
# Strict JSON: no single-quoted strings (Spark's reader allows them by default).
JSON_OPTIONS = {"allowSingleQuotes": "false"}


def parse_theme_replies(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (reply_id, survey, position, categoria, cantidad, porcentaje) of
    the JSON array between a reply's first '[' and last ']', and the
    reply_id values that hold no such array.

    The span must be one strict JSON value, an array whose elements are all
    objects; missing fields default to '', 0 and 0.0."""
    span = F.regexp_extract(F.col("reply"), r"(?s)\[.*\]", 0)
    wrapped = F.concat(F.lit('{"a":'), span, F.lit("}"))
    raw = F.from_json(wrapped, RAW_SCHEMA, JSON_OPTIONS)["a"]
    ok = ((span != "")
          & is_one_json_value(span)
          & F.coalesce(F.schema_of_variant(F.try_parse_json(span)).rlike("^ARRAY<(OBJECT|VOID)"), F.lit(False))
          & raw.isNotNull()
          & F.coalesce(F.forall(raw, lambda e: F.coalesce(e.startswith("{"), F.lit(False))),
                       F.lit(False)))
    checked = replies.select("reply_id", "survey", "requested_at", wrapped.alias("_wrapped"),
                             ok.alias("ok"))
    items = F.from_json(F.col("_wrapped"), REPLY_SCHEMA, JSON_OPTIONS)["a"]
    good = checked.filter("ok").select("reply_id", "survey", "requested_at", F.posexplode(items))
    rows = good.select("reply_id", "survey", "requested_at", F.col("pos").cast("int").alias("position"),
                       F.coalesce(F.col("col.categoria"), F.lit("")).alias("categoria"),
                       F.coalesce(F.col("col.cantidad"), F.lit(0)).cast("long").alias("cantidad"),
                       F.coalesce(F.col("col.porcentaje"), F.lit(0.0)).alias("porcentaje"))
    rejected = checked.filter(~F.col("ok")).select("reply_id", "survey")
    return rows, rejected


def doubt_topics_from_replies(replies: DataFrame, period: Period | str) -> DataFrame:
    """Per survey, the rows of its latest usable reply of the month."""
    p = Period.parse(period)
    rows, _ = parse_theme_replies(replies.filter(in_days(replies, "requested_at", p.start, p.end)))
    latest = rows.groupBy("survey").agg(
        F.max(F.struct("requested_at", "reply_id")).alias("_m")).select(
        "survey", F.col("_m.reply_id").alias("reply_id"))
    return rows.join(latest, ["survey", "reply_id"]).select(
        "survey", "reply_id", "position", "categoria", F.col("cantidad").alias("respuestas"),
        F.col("porcentaje").alias("pct_total"))


# Labelling with a model trained on hand-labelled examples.

# Size of the hashed feature space of the theme labeller.
HASHED_FEATURES = 1 << 16


def with_tokens(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``_tokens``: folded words of 2+ characters and adjacent word pairs."""
    words = F.regexp_extract_all(F.lower(ascii_fold(F.col(text_col))), F.lit("[a-z0-9]{2,}"), 0)
    with_words = df.withColumn("_words", words)
    w = F.col("_words")
    n = F.greatest(F.size(w) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(w, 1, n), F.slice(w, 2, n), lambda a, b: F.concat_ws(" ", a, b))
    return with_words.withColumn("_tokens", F.concat(w, pairs)).drop("_words")


def with_folded(df: DataFrame, text_col: str = "text") -> DataFrame:
    return df.withColumn("_folded", F.lower(ascii_fold(F.col(text_col))))


def train_theme_labeller(examples: DataFrame, smoothing: float = 0.5) -> PipelineModel:
    """Multinomial naive Bayes over hashed folded words and word pairs.

    Hashing needs no vocabulary pass, so training reads the examples twice:
    once for the label index and once for the class-conditional counts."""
    hashing = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=HASHED_FEATURES)
    indexer = StringIndexer(inputCol="theme", outputCol="_label", handleInvalid="skip")
    model = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                       smoothing=smoothing, modelType="multinomial")
    fitted = Pipeline(stages=[hashing, indexer, model]).fit(with_tokens(examples))
    fitted_hashing, fitted_indexer, fitted_model = fitted.stages
    to_theme = IndexToString(inputCol="_pred", outputCol="predicted", labels=fitted_indexer.labels)
    # The label indexer is only needed for training; scoring keeps every row.
    return PipelineModel(stages=[fitted_hashing, fitted_model, to_theme])


def label_themes(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Add ``predicted`` to every text row (the labeller never drops a row)."""
    scored = model.transform(with_tokens(texts))
    return scored.drop("_tokens", "_features", "rawPrediction", "probability", "_pred")


def label_with_batch_model(texts: DataFrame, predict, text_col: str = "text",
                           out: str = "predicted") -> DataFrame:
    """Label texts with a caller's batch model on the executors.

    ``predict`` takes a pandas Series of texts and returns a Series of themes
    of the same length; it runs once per Arrow batch (``mapInPandas``), so a
    model loaded inside it is reused across the batch's rows."""
    schema = StructType([*texts.schema.fields, StructField(out, StringType())])

    def apply(batches):
        for batch in batches:
            batch[out] = list(predict(batch[text_col]))
            yield batch
    return texts.mapInPandas(apply, schema)


def doubt_theme_classifier(examples: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Train on examples whose id is not a multiple of ``holdout_every`` and
    label the held-out ones."""
    held = F.pmod(F.col("example_id"), F.lit(holdout_every)) == 0
    model = train_theme_labeller(examples.filter(~held))
    test = examples.filter(held).select("example_id", F.col("theme").alias("_theme"), "text")
    return label_themes(model, test).select("example_id", F.col("_theme").alias("theme"),
                                            "predicted")


def theme_labeller(examples: DataFrame, model_path: str | None = None) -> PipelineModel:
    """The labeller saved at ``model_path`` if there is one; otherwise train
    it on ``examples`` and save it there, so later runs skip training."""
    if model_path is not None and path_exists(examples.sparkSession, model_path):
        return PipelineModel.load(model_path)
    model = train_theme_labeller(examples)
    if model_path is not None:
        model.write().overwrite().save(model_path)
    return model


def doubt_topics(responses: DataFrame, examples: DataFrame, period: Period | str,
                 specs: Sequence[SurveySpec] = SURVEYS,
                 model: PipelineModel | None = None) -> DataFrame:
    """Per survey, count and share of the month's doubt texts by theme."""
    model = model or train_theme_labeller(examples)
    texts = doubt_texts(responses, period, specs)
    labelled = label_themes(model, texts)
    counts = labelled.groupBy("survey", F.col("predicted").alias("tema")).agg(
        F.count(F.lit(1)).alias("respuestas"))
    return with_share(counts, "respuestas", "pct_total", by=["survey"], dp=1, half_even=True)


def doubt_theme_clusters(responses: DataFrame, period: Period | str, k: int = 6,
                         seed: int = 7, terms_per_theme: int = 3,
                         specs: Sequence[SurveySpec] = SURVEYS) -> DataFrame:
    """Unsupervised themes: k-means over TF-IDF of folded words (Portuguese
    stop words removed); each theme is named by the words most of its texts hold and
    counts its texts per survey."""
    spark = responses.sparkSession
    schema = "survey string, cluster int, tema string, respuestas bigint"
    stop = sorted({unicodedata.normalize("NFKD", w).encode("ascii", "ignore").decode()
                   for w in StopWordsRemover.loadDefaultStopWords("portuguese")})
    words = Pipeline(stages=[
        RegexTokenizer(inputCol="_folded", outputCol="_words", pattern="[a-z0-9]+", gaps=False,
                       minTokenLength=3),
        StopWordsRemover(inputCol="_words", outputCol="_kept", stopWords=stop),
        HashingTF(inputCol="_kept", outputCol="_tf", numFeatures=HASHED_FEATURES)])
    texts = with_folded(doubt_texts(responses, period, specs))
    # k-means passes over the vectors once per iteration; keep them instead
    # of recomputing the text pipeline each time.
    featured = words.fit(texts).transform(texts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # k-means cannot seed more centres than there are distinct points.
        points = featured.select(F.array_sort("_kept")).distinct().limit(k).count()
        if points > 1:
            model = Pipeline(stages=[
                IDF(inputCol="_tf", outputCol="_tfidf"), Normalizer(inputCol="_tfidf", outputCol="_features"),
                KMeans(featuresCol="_features", predictionCol="cluster", k=points, seed=seed, maxIter=30),
            ]).fit(featured)
            clustered = model.transform(featured)
        else:
            clustered = featured.withColumn("cluster", F.lit(0))
        terms = (clustered.select("cluster", F.explode(F.array_distinct("_kept")).alias("term"))
                 .groupBy("cluster", "term").agg(F.count(F.lit(1)).alias("n")))
        named = rank_within(terms, ["cluster"], [F.desc("n"), F.col("term")]).filter(
            F.col("rank") <= terms_per_theme).groupBy("cluster").agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))),
                                     lambda t: t["term"]), " ").alias("tema"))
        counts = clustered.groupBy("survey", "cluster").agg(F.count(F.lit(1)).alias("respuestas"))
        # One row per survey and theme; computed before the vectors are released.
        rows = counts.join(named, "cluster", "left").select(
            "survey", "cluster", F.coalesce("tema", F.lit("")), "respuestas").collect()
    finally:
        featured.unpersist()
    shared = with_share(spark.createDataFrame(rows, schema), "respuestas", "pct_total", by=["survey"],
                        dp=1, half_even=True)
    return shared.select("survey", "cluster", "tema", "respuestas", "pct_total")


# Jobs over the tables under ``root``.

def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey_responses")


def doubt_texts_job(spark, root, month: str = DEFAULT_MONTH) -> DataFrame:
    return doubt_texts(_responses(spark, root), month)


def doubt_volume_job(spark, root, month: str = DEFAULT_MONTH) -> DataFrame:
    return doubt_volume(_responses(spark, root), month)


def doubt_sample_per_survey_job(spark, root, month: str = DEFAULT_MONTH) -> DataFrame:
    return doubt_sample_per_survey(_responses(spark, root), month)


def doubt_term_frequencies_job(spark, root, month: str = DEFAULT_MONTH) -> DataFrame:
    return doubt_term_frequencies(_responses(spark, root), month)


def multichoice_option_counts_job(spark, root, month: str = DEFAULT_MONTH) -> DataFrame:
    return multichoice_option_counts(_responses(spark, root), month)


def _replies(spark, root) -> DataFrame:
    return read_table(spark, root, "theme_replies", ["reply_id", "survey", "requested_at", "reply"])


def theme_reply_parse_job(spark, root, out: str | None = None) -> DataFrame:
    """Parsed theme rows; rejected reply ids are written apart to ``out``."""
    rows, rejected = parse_theme_replies(_replies(spark, root))
    rejected.write.mode("overwrite").parquet(out or scratch_path(spark, "theme_reply_rejects"))
    return rows.drop("requested_at")


def doubt_topics_from_replies_job(spark, root, month: str = DEFAULT_MONTH) -> DataFrame:
    return doubt_topics_from_replies(_replies(spark, root), month)


def _examples(spark, root) -> DataFrame:
    return read_table(spark, root, "theme_examples", ["example_id", "survey", "text", "theme"])


def doubt_theme_classifier_job(spark, root) -> DataFrame:
    return doubt_theme_classifier(_examples(spark, root))


def doubt_topics_job(spark, root, month: str = DEFAULT_MONTH,
                     model_path: str | None = None) -> DataFrame:
    examples = _examples(spark, root)
    model = theme_labeller(examples, model_path) if model_path else None
    return doubt_topics(_responses(spark, root), examples, month, model=model)


def doubt_theme_clusters_job(spark, root, month: str = DEFAULT_MONTH) -> DataFrame:
    return doubt_theme_clusters(_responses(spark, root), month)
