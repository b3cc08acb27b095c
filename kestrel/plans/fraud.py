"""Named jobs over ``card_transactions``: profiling, feature preparation, model training and evaluation.

The chain is: standardise time and amount on the whole table, assemble the
thirty features, split 80/20 with a seeded per-row draw, undersample the
training negatives, fit an elastic-net logistic regression, then score and
evaluate.  ``*_SQL`` constants state the exactly defined results in DuckDB
SQL over a view ``card_transactions``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import fraud as M
from kestrel.operators import profiling as E
from kestrel.operators.fraud import CARD_COLUMNS, FEATURES, V_COLUMNS
from kestrel.operators.ranking import dense_ids_by_position
from kestrel.session import cut_lineage, fresh_path
from kestrel.sources.tables import read_table, read_table_with_position, read_table_with_row_key

KEY = "row_key"
SPLIT_SEED = 1234
BALANCE_SEED = 4321


def cards(spark: SparkSession, base: str) -> DataFrame:
    """The transactions with a stable per-row key (file name and row index)."""
    return read_table_with_row_key(spark, base, "card_transactions", KEY)


def _plain(spark, base) -> DataFrame:
    """The transactions without a row key, so scans read only the columns a job uses."""
    return read_table(spark, base, "card_transactions").select(*CARD_COLUMNS)


def missing_values(spark, base):
    """NULL or NaN count per column."""
    return E.missing_values(_plain(spark, base), CARD_COLUMNS)


def describe_transactions(spark, base):
    """count, mean, std, min, quartiles and max per column."""
    return E.describe(_plain(spark, base), CARD_COLUMNS)


def approx_quantiles(spark, base):
    """Approximate quantiles per column from fixed-size sketches."""
    return E.approx_quantiles(_plain(spark, base), CARD_COLUMNS)


def transaction_histograms(spark, base):
    """Histograms of time, amount, and time per class."""
    return E.histogram(_plain(spark, base), E.class_groups())


def transaction_density(spark, base):
    """Gaussian kernel density curves of time, amount, and time per class."""
    return E.kernel_density(_plain(spark, base), E.class_groups())


def class_counts(spark, base):
    """Rows per class."""
    return E.class_counts(_plain(spark, base))


def class_imbalance(spark, base):
    """Fraud and non-fraud counts and their ratio in percent."""
    return E.class_imbalance(_plain(spark, base))


def daily_fraud_rate(spark, base):
    """Transactions, frauds and fraud share per day of the payment window."""
    return E.daily_class_rate(_plain(spark, base))


def correlation_matrix(spark, base):
    """Pearson correlation of every column pair."""
    return E.correlation_matrix(_plain(spark, base), CARD_COLUMNS)


def sample_transactions(spark, base, n: int = 1000, seed: int = 42):
    """Exactly min(n, N) random rows without replacement."""
    return E.sample_rows(cards(spark, base), n, KEY, seed).select(*CARD_COLUMNS)


def inspection_sample(spark, base, seed: int = 42):
    """All frauds plus two thousand random non-frauds."""
    return E.inspection_sample(cards(spark, base), KEY, "class", 2000, seed).select(*CARD_COLUMNS)


def _standardized(spark, base) -> DataFrame:
    return M.standardize(cards(spark, base), ["amount", "time"])


def standardize_transactions(spark, base):
    """time and amount replaced by z-scores fitted on the whole table."""
    scaled = M.standardize(_plain(spark, base), ["amount", "time"])
    return scaled.select(*V_COLUMNS, "amount_scaled", "time_scaled", "class")


def _vectors(spark, base) -> DataFrame:
    vectors, _ = M.assemble_features(_standardized(spark, base), FEATURES, "class", keep=[KEY])
    return vectors


def fraud_feature_vectors(spark, base):
    """Complete rows as (features, label)."""
    return _vectors(spark, base).select("features", "label")


def training_features(spark, base) -> DataFrame:
    """The features of all complete rows as named columns, scaled as for training."""
    vectors, _ = M.assemble_features(M.standardize(_plain(spark, base), ["amount", "time"]), FEATURES, "class")
    return M.unpack_features(vectors)


def _split(spark, base) -> DataFrame:
    return M.train_test_split(_vectors(spark, base), KEY, 0.8, SPLIT_SEED)


def train_test_split(spark, base, weights: tuple[float, float] = (0.8, 0.2), seed: int = SPLIT_SEED):
    """Feature rows with split 'train' or 'test', in the proportion of ``weights``."""
    split = M.train_test_split(_vectors(spark, base), KEY, weights[0] / sum(weights), seed)
    return split.select("features", "label", "split")


def _balanced(split: DataFrame) -> DataFrame:
    return M.undersample(split.filter(F.col("split") == "train"), KEY, "label", BALANCE_SEED)


def undersample_negatives(spark, base):
    """Training rows with negatives undersampled to match the positives."""
    return _balanced(_split(spark, base)).select("features", "label")


@dataclass
class TrainedModel:
    model: LogisticRegressionModel
    split: DataFrame
    balanced: DataFrame


def fit(spark: SparkSession, base: str) -> TrainedModel:
    """Scale, split, balance and fit the classifier on the tables in ``base``.

    Both sets are stored once, since fitting and every metric read them again.
    """
    split = cut_lineage(_split(spark, base))
    balanced = cut_lineage(_balanced(split))
    return TrainedModel(M.train_classifier(balanced), split, balanced)


def train_fraud_classifier(spark, base):
    """The fitted classifier's coefficients and intercept."""
    return M.coefficients(spark, fit(spark, base).model)


def score_transactions(spark, base):
    """Held-out rows scored by the classifier."""
    t = fit(spark, base)
    return M.score(t.model, t.split.filter(F.col("split") == "test"))


def evaluate(t: TrainedModel) -> DataFrame:
    """Weighted F1 and hard-label areas on test rows, ROC area on balanced training rows."""
    test = M.score(t.model, t.split.filter(F.col("split") == "test"))
    train = M.score(t.model, t.balanced)
    hard = M.hard_label_metrics(test)
    auc = M.area_under_roc(train)
    return hard.join(auc, how="left").select("weighted_f1", "area_roc_hard", "area_pr_hard",
                                              F.col("auc").alias("auc_train"))


def fraud_model_evaluation(spark, base):
    """One row of evaluation metrics."""
    return evaluate(fit(spark, base))


def roc_curve(spark, base):
    """ROC points of the classifier on the balanced training rows."""
    t = fit(spark, base)
    return M.roc_curve(M.score(t.model, t.balanced))


def run_tuning(spark: SparkSession, base: str, model_path: str) -> DataFrame:
    """Choose the classifier's penalty by cross-validation and save the classifier fitted with it on the balanced training set.

    Returns ``(regularisation, mixing, auc, chosen)``, one row per candidate.  The scoring stream can load the
    saved classifier.  Without any training row there is nothing to fit, and nothing is saved.
    """
    balanced = cut_lineage(_balanced(_split(spark, base)))
    ranked = M.tune_classifier(balanced, key=KEY)
    if not balanced.isEmpty():
        M.save_model(M.train_classifier(balanced, reg=ranked[0].reg, elastic_net=ranked[0].elastic_net), model_path)
    return spark.createDataFrame([(c.reg, c.elastic_net, c.auc, c is ranked[0]) for c in ranked],
                                 "regularisation double, mixing double, auc double, chosen boolean")


def fraud_model_tuning(spark, base):
    """Candidates for the classifier's penalty with their cross-validated scores; the chosen one's classifier is saved in the shared folder."""
    return run_tuning(spark, base, f"{fresh_path(spark, 'fraud_tuning')}/model")


def unpack_features(spark, base):
    """Feature vectors back to named columns."""
    return M.unpack_features(_vectors(spark, base))


def balanced_correlation_matrix(spark, base):
    """Pearson correlations of features and label on the balanced training rows."""
    flat = M.unpack_features(_balanced(_split(spark, base)))
    return E.correlation_matrix(flat, [*FEATURES, "label"])


@dataclass
class TrainingReport:
    missing: DataFrame
    imbalance: DataFrame
    class_counts: DataFrame
    metrics: DataFrame
    model_path: str


def run_training(spark: SparkSession, base: str, model_path: str,
                 report_path: str | None = None) -> TrainingReport | None:
    """Profile, scale, split, balance, train, evaluate and save the classifier.

    Saving fails when ``model_path`` already exists.  With ``report_path``
    the profile (missing values, class imbalance), the class counts per set
    and the evaluation metrics are written there as Parquet tables and the
    returned frames read them back; otherwise nothing is evaluated and None
    is returned.
    """
    t = fit(spark, base)
    M.save_model(t.model, model_path)
    if report_path is None:
        return None
    plain = _plain(spark, base)
    sets = (t.split.select(F.lit("full").alias("set"), "label")
            .unionByName(t.split.select(F.col("split").alias("set"), "label"))
            .unionByName(t.balanced.select(F.lit("balanced").alias("set"), "label")))
    counts = sets.groupBy("set", "label").agg(F.count(F.lit(1)).alias("n"))
    report = {"missing_values": E.missing_values(plain, CARD_COLUMNS),
              "class_imbalance": E.class_imbalance(plain),
              "class_counts": counts,
              "evaluation": evaluate(t)}
    for name, df in report.items():
        df.write.mode("errorifexists").parquet(f"{report_path}/{name}")
    report = {name: spark.read.parquet(f"{report_path}/{name}") for name in report}
    return TrainingReport(report["missing_values"], report["class_imbalance"],
                          report["class_counts"], report["evaluation"], model_path)


def fraud_model_training(spark, base):
    """Run the whole training job into a fresh folder of the shared storage; returns class counts per set.

    The folder holds the saved model and the report tables (profile, class
    counts, evaluation metrics).
    """
    work = fresh_path(spark, "fraud_model")
    return run_training(spark, base, f"{work}/model", f"{work}/report").class_counts


def _field(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def feed_messages(scaled: DataFrame, id_col: str = "_id") -> DataFrame:
    """``(msg_key, body)``: the row id as text and a headerless CSV body of 32 fields.

    ``scaled`` carries a dense row id in ``id_col``.  Doubles are written
    with Java's shortest round-tripping text, so each field reads back as
    the same double; NULL is an empty field.
    """
    body = F.concat_ws(",", F.col(id_col).cast("double").cast("string"),
                       *[_field(c) for c in [*V_COLUMNS, "amount_scaled", "time_scaled", "class"]])
    return scaled.select(F.col(id_col).cast("string").alias("msg_key"), body.alias("body"))


def publish_messages(messages: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Publish messages to a folder (files) or, with ``fmt='kafka'``, to a topic.

    For Kafka pass ``kafka.bootstrap.servers`` and ``topic`` options; the
    connector must be on the classpath.
    """
    out = messages.select(F.col("msg_key").alias("key"), F.col("body").alias("value")) \
        if fmt == "kafka" else messages
    writer = out.write.format(fmt).options(**options)
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("errorifexists").save(path)


def transaction_feed(spark, base):
    """Scaled transactions as messages, published to a fresh folder and read back."""
    path = fresh_path(spark, "transaction_feed")
    rows = read_table_with_position(spark, base, "card_transactions")
    scaled = M.standardize(dense_ids_by_position(rows, name="_id"), ["amount", "time"])
    publish_messages(feed_messages(scaled), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# DuckDB statements over a view ``card_transactions``.

def _nan(c: str) -> str:
    """NaN test by text form (DuckDB can fold ``isnan`` wrongly from Parquet statistics)."""
    return f"lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan')"


def _val(c: str) -> str:
    return f"CASE WHEN NOT {_nan(c)} THEN {c} END" if c != "class" else "CAST(class AS DOUBLE)"


MISSING_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(count_if({_val(c)} IS NULL) AS BIGINT) AS n_missing FROM card_transactions"
    for c in CARD_COLUMNS)

DESCRIBE_TRANSACTIONS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS "column", CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM (SELECT {_val(c)} AS v FROM card_transactions)""" for c in CARD_COLUMNS)

CLASS_COUNTS_SQL = "SELECT class, CAST(count(*) AS BIGINT) AS n FROM card_transactions GROUP BY class"

CLASS_IMBALANCE_SQL = """
SELECT CAST(count_if(class = 1) AS BIGINT) AS positives, CAST(count_if(class = 0) AS BIGINT) AS negatives,
       CASE WHEN count_if(class = 0) > 0 THEN 100.0 * count_if(class = 1) / count_if(class = 0) END AS ratio_pct
FROM card_transactions
"""


def _corr_sql(cols: list[str], source: str) -> str:
    longs = "\n  UNION ALL ".join(f"SELECT rid, '{c}' AS col, {_val(c)} AS v FROM t" for c in cols)
    return f"""
WITH t AS (SELECT row_number() OVER () AS rid, * FROM {source}),
l AS (
  {longs}
)
SELECT x.col AS a, y.col AS b,
       CASE WHEN regr_count(y.v, x.v) >= 2 AND regr_sxx(y.v, x.v) > 0 AND regr_syy(y.v, x.v) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(y.v, x.v) / sqrt(regr_sxx(y.v, x.v) * regr_syy(y.v, x.v))))
       END AS r
FROM l x JOIN l y ON x.rid = y.rid
GROUP BY 1, 2
"""


CORRELATION_MATRIX_SQL = _corr_sql(CARD_COLUMNS, "card_transactions")

_SCALED_CTE = """
WITH s AS (
  SELECT avg(CASE WHEN NOT lower(CAST(amount AS VARCHAR)) IN ('nan', '-nan') THEN amount END) AS am,
         stddev_pop(CASE WHEN NOT lower(CAST(amount AS VARCHAR)) IN ('nan', '-nan') THEN amount END) AS asd,
         avg(CASE WHEN NOT lower(CAST(time AS VARCHAR)) IN ('nan', '-nan') THEN time END) AS tm,
         stddev_pop(CASE WHEN NOT lower(CAST(time AS VARCHAR)) IN ('nan', '-nan') THEN time END) AS tsd
  FROM card_transactions
), z AS (
  SELECT c.*,
         CASE WHEN s.asd = 0 THEN (CASE WHEN lower(CAST(c.amount AS VARCHAR)) IN ('nan', '-nan') THEN c.amount WHEN c.amount IS NOT NULL THEN 0.0 END)
              ELSE (c.amount - s.am) / s.asd END AS amount_scaled,
         CASE WHEN s.tsd = 0 THEN (CASE WHEN lower(CAST(c.time AS VARCHAR)) IN ('nan', '-nan') THEN c.time WHEN c.time IS NOT NULL THEN 0.0 END)
              ELSE (c.time - s.tm) / s.tsd END AS time_scaled
  FROM card_transactions c, s
)"""

_V_LIST = ", ".join(V_COLUMNS)

STANDARDIZE_TRANSACTIONS_SQL = f"{_SCALED_CTE} SELECT {_V_LIST}, amount_scaled, time_scaled, class FROM z"

UNPACK_FEATURES_SQL = f"""{_SCALED_CTE}
SELECT {_V_LIST}, amount_scaled, time_scaled, CAST(class AS DOUBLE) AS label FROM z
WHERE class IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL AND NOT {_nan(c)}' for c in FEATURES)}
"""

_GROUPS_SQL = """
  SELECT 'time' AS "column", 'all' AS grp, CASE WHEN NOT lower(CAST(time AS VARCHAR)) IN ('nan', '-nan') THEN time END AS v FROM card_transactions
  UNION ALL SELECT 'amount', 'all', CASE WHEN NOT lower(CAST(amount AS VARCHAR)) IN ('nan', '-nan') THEN amount END FROM card_transactions
  UNION ALL SELECT 'time', 'class=0', CASE WHEN NOT lower(CAST(time AS VARCHAR)) IN ('nan', '-nan') THEN time END FROM card_transactions WHERE class = 0
  UNION ALL SELECT 'time', 'class=1', CASE WHEN NOT lower(CAST(time AS VARCHAR)) IN ('nan', '-nan') THEN time END FROM card_transactions WHERE class = 1
"""

TRANSACTION_HISTOGRAMS_SQL = f"""
WITH g AS (SELECT * FROM ({_GROUPS_SQL}) WHERE v IS NOT NULL),
p AS (
  SELECT "column", grp, count(*) AS n, min(v) AS mn, max(v) AS mx,
         quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
  FROM g GROUP BY 1, 2
), b AS (
  SELECT *, CAST(CASE WHEN iqr = 0 OR mx = mn THEN least(50, ceil(sqrt(n)))
              ELSE least(50, greatest(1, ceil((mx - mn) / (2 * iqr * pow(n, -1.0 / 3))))) END AS INT) AS bins
  FROM p
), e AS (
  SELECT b."column", b.grp, b.n, b.bins, CAST(k AS INT) AS bin,
         b.mn + (k - 1) * ((b.mx - b.mn) / b.bins) AS lo, b.mn + k * ((b.mx - b.mn) / b.bins) AS hi
  FROM b, range(1, b.bins + 1) t(k)
)
SELECT e."column", e.grp, e.bin, e.lo, e.hi, CAST(count(g.v) AS BIGINT) AS n,
       CASE WHEN e.hi <> e.lo THEN count(g.v) / (e.n * (e.hi - e.lo)) END AS density
FROM e LEFT JOIN g ON g."column" = e."column" AND g.grp = e.grp
  AND g.v >= e.lo AND (g.v < e.hi OR e.bin = e.bins)
GROUP BY e."column", e.grp, e.bin, e.lo, e.hi, e.n
"""

TRANSACTION_DENSITY_SQL = f"""
WITH g AS (SELECT * FROM ({_GROUPS_SQL}) WHERE v IS NOT NULL),
p AS (
  SELECT "column", grp, count(*) AS n, min(v) AS mn, max(v) AS mx,
         stddev_samp(v) * pow(count(*), -0.2) AS h
  FROM g GROUP BY 1, 2
), x AS (
  SELECT p.*, CAST(j AS INT) AS j, p.mn + j * (p.mx - p.mn) / 99.0 AS x FROM p, range(0, 100) t(j)
)
SELECT x."column", x.grp, x.j, x.x,
       CASE WHEN x.h > 0 THEN avg(exp(-pow((x.x - g.v) / x.h, 2) / 2)) / (x.h * sqrt(2 * pi())) END AS density
FROM x JOIN g ON g."column" = x."column" AND g.grp = x.grp
GROUP BY x."column", x.grp, x.j, x.x, x.h
"""


DAILY_FRAUD_RATE_SQL = f"""
SELECT CAST(floor(time / 86400) AS INT) AS day, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count_if(class = 1) AS BIGINT) AS frauds, count_if(class = 1) / count(*) AS fraud_share
FROM card_transactions WHERE time IS NOT NULL AND NOT {_nan('time')}
GROUP BY 1
"""
