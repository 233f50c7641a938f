"""Each employee's risk of leaving in a year, learned from the exits of the years before.

Every year of employment is one observation: the employee's attributes on 1 January, and whether they left in that
year.  Attributes are cut into bands, so equal observations are counted together and the model is fitted on those
counts.  Termination dates from the scored year on, reasons and statuses never enter.  Sex, race and marital status are
left out too, as a risk shouldn't rest on them.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.sources import sinks

#: Values of all attributes are hashed to so many weights, so the model's size doesn't depend on the data.
WEIGHTS = 1 << 14
ATTRIBUTES = ("tenure", "age", "department", "position", "pay", "performance", "engagement", "satisfaction", "projects")
#: The year of an observation is an attribute as well, so that good and bad years don't blur the others.
SEASON = "season"


def attributes_on(day: Column) -> dict[str, Column]:
    """An employee's attributes on a day as names of bands; a missing value is a band of its own."""

    def band(value: Column, width: float, most: float) -> Column:
        known = F.when(~F.isnan(value.cast("double")), value.cast("double"))
        return F.floor(F.least(known, F.lit(most)) / width).cast("string")

    tenure = F.datediff(day, "DateofHire") / 365.25
    bands = {
        "tenure": band(tenure, 1, 20),
        "age": band(F.datediff(day, "DOB") / 365.25, 5, 100),
        "department": F.trim("Department"),
        "position": F.trim("Position"),
        "pay": band(F.col("PayRate"), 10, 200),
        "performance": F.col("PerformanceScore").cast("string"),
        "engagement": band(F.col("EngagementSurvey"), 0.5, 10),
        "satisfaction": F.col("EmpSatisfaction").cast("string"),
        "projects": band(F.col("SpecialProjectsCount"), 1, 10),
    }
    return {name: F.coalesce(value, F.lit("missing")) for name, value in bands.items()}


def observations(df: DataFrame, year: int, history: int) -> DataFrame:
    """Counted years of employment before ``year``: the attributes, the season, ``left`` (0 or 1) and ``n``.

    Someone counts in a year if hired before it and not terminated before it.
    """
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    known_exit = F.year(F.when(F.col("DateofTermination") < start, F.col("DateofTermination")))
    first, last = F.greatest(F.year("DateofHire") + 1, F.lit(year - history)), F.least(known_exit, F.lit(year - 1))
    years = F.when(first <= last, F.sequence(first, last))
    spells = df.where(F.col("DateofHire") < start).withColumn("known_exit", known_exit).withColumn("observed", F.explode(years))
    rows = spells.select(
        *[v.alias(k) for k, v in attributes_on(F.make_date("observed", F.lit(1), F.lit(1))).items()],
        F.col("observed").cast("string").alias(SEASON),
        F.coalesce((F.col("known_exit") == F.col("observed")).cast("double"), F.lit(0.0)).alias("left"),
    )
    return rows.groupBy(*ATTRIBUTES, SEASON, "left").agg(F.count(F.lit(1)).cast("double").alias("n"))


def fit_model(observed: DataFrame) -> PipelineModel:
    """A logistic regression on the counted observations."""
    hasher = FeatureHasher(inputCols=[*ATTRIBUTES, SEASON], outputCol="features", numFeatures=WEIGHTS)
    regression = LogisticRegression(labelCol="left", weightCol="n", regParam=1e-5, maxIter=60, standardization=False)
    return PipelineModel([hasher, regression.fit(hasher.transform(observed))])


def influences(model: PipelineModel, observed: DataFrame) -> DataFrame:
    """What each value of each attribute adds to the log-odds of leaving (``log_odds``), and the attribute's ``influence``.

    The influence is the standard deviation of ``log_odds`` over all observations, so 0 means that the attribute doesn't
    matter.  ``log_odds`` is relative to the attribute's mean.
    """
    listed = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES])
    values = observed.select(F.inline(listed), "n").groupBy("attribute", "value").agg(F.sum("n").alias("observations"))
    alone = values.select("*", *[F.when(F.col("attribute") == a, F.col("value")).alias(a) for a in ATTRIBUTES], F.lit(None).cast("string").alias(SEASON))
    weighed = model.transform(alone).select("attribute", "value", "observations", vector_to_array("rawPrediction")[1].alias("w"))
    n, w, attribute = F.col("observations"), F.col("w"), Window.partitionBy("attribute")
    mean = F.sum(n * w).over(attribute) / F.sum(n).over(attribute)
    centred = weighed.select("attribute", "value", "observations", (w - mean).alias("log_odds"))
    spread = F.sqrt(F.sum(n * F.col("log_odds") ** 2).over(attribute) / F.sum(n).over(attribute))
    return centred.select("attribute", "value", n.cast("long").alias("observations"), "log_odds", spread.alias("influence"))


def staff_at_start(df: DataFrame, year: int) -> DataFrame:
    """Records hired before 1 January of ``year`` and not terminated before that day."""
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    return df.where((F.col("DateofHire") < start) & (F.col("DateofTermination").isNull() | (F.col("DateofTermination") >= start)))


def score_staff(df: DataFrame, year: int, model: PipelineModel | None, otherwise: float = 0.0) -> DataFrame:
    """``EmpID``, ``exit_risk`` and ``exited`` of everyone employed on 1 January of ``year``; without a model, all risks are ``otherwise``."""
    exited = F.coalesce(F.year("DateofTermination") == year, F.lit(False)).alias("exited")
    staff = staff_at_start(df, year).select("EmpID", exited, *[v.alias(k) for k, v in attributes_on(F.make_date(F.lit(year), F.lit(1), F.lit(1))).items()])
    if model is None:
        return staff.select("EmpID", F.lit(otherwise).alias("exit_risk"), "exited")
    # The newest season known stands for the scored year.  Sums of doubles depend on the order of tasks in their last digits.
    scored = model.transform(staff.withColumn(SEASON, F.lit(str(year - 1))))
    return scored.select("EmpID", F.round(vector_to_array("probability")[1], 6).alias("exit_risk"), "exited")


def quality(scored: DataFrame, year: int, constant: float) -> DataFrame:
    """One row: the mean squared error of the risks of ``year``, and that of one constant risk for all."""
    outcome = F.col("exited").cast("double")
    return scored.agg(
        F.lit(year).alias("year"), F.count(F.lit(1)).alias("staff"), F.count_if("exited").alias("exits"),
        F.avg((F.col("exit_risk") - outcome) ** 2).alias("squared_error"),
        F.lit(constant).alias("constant_risk"), F.avg((F.lit(constant) - outcome) ** 2).alias("constant_squared_error"))


def run_exit_risk(df: DataFrame, year: int | None, output_dir: str, history: int = 5) -> DataFrame:
    """Fit on the ``history`` years before ``year`` and score its staff; returns the written scores.

    Writes the tables ``exit_risk_observations``, ``exit_risk_scores``, ``exit_risk_influences`` and ``exit_risk_quality``, and the
    model to a new folder under ``exit_risk_model``.  If nobody or everybody left in the years before, there is
    nothing to tell people apart: all get the share of leavers of the year before, and no model or influences are written.
    """
    year = 0 if year is None else year  # without any event there is no staff either
    observed = sinks.replace_table(observations(df, year, history), output_dir, "exit_risk_observations")
    n, left = F.col("n"), F.col("left")
    before = F.col(SEASON) == str(year - 1)
    totals = observed.agg(F.sum(n * left).alias("left"), F.sum(n).alias("n"),
                          F.sum(F.when(before, n * left)).alias("last_left"), F.sum(F.when(before, n)).alias("last_n")).first()
    constant = (totals["last_left"] or 0.0) / (totals["last_n"] or 1.0)
    model = None
    if 0 < (totals["left"] or 0) < (totals["n"] or 0):
        path = f"{output_dir}/exit_risk_model/{sinks.new_run_name()}"
        fit_model(observed).save(path)
        model = PipelineModel.load(path)  # without the summary of its training, which can't always be sent to tasks
        sinks.replace_table(influences(model, observed), output_dir, "exit_risk_influences")
    scored = sinks.replace_table(score_staff(df, year, model, constant), output_dir, "exit_risk_scores")
    sinks.replace_table(quality(scored, year, constant), output_dir, "exit_risk_quality")
    return scored
