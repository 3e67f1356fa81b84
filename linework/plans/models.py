"""Learned models: grades from scores, and a low-rank model of the summed matrix.

Both train with Spark MLlib, so fitting is distributed over the same
partitions as the data. Train/test splits hash a stable id with a fixed
seed, which keeps the split identical however the data is partitioned.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.aggregates import rank_ascending
from linework.operators.records import first_copy
from linework.plans.grades import GRADES
from linework.plans.matrices import coordinate_matrix_sum
from linework.session import checkpoint
from linework.sources.landing import read_table
from linework.sources.layouts import students


def in_training_split(key: Column, seed: int = 42, train_percent: int = 80) -> Column:
    """A fixed pseudo-random ``train_percent`` share of rows, by hashing ``key`` with ``seed``."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(100)) < train_percent


def labelled_scores(lines: DataFrame) -> DataFrame:
    """``line_id, score1, score2, grade`` of distinct complete records with valid scores and grade."""
    recs = students(lines).where("complete")
    recs = recs.withColumn("grade", F.upper("grade")).where(
        F.col("score1").isNotNull() & F.col("score2").isNotNull() & F.col("grade").isin(*GRADES)
    )
    return first_copy(recs.select("line_id", "score1", "score2", "grade"))


def grade_model(train: DataFrame) -> Pipeline:
    """Grade labels indexed, scores (and their mean) assembled, and a decision tree fitted."""
    labels = StringIndexer(inputCol="grade", outputCol="label", stringOrderType="alphabetAsc")
    features = VectorAssembler(inputCols=["score1", "score2", "mean_score"], outputCol="features")
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=6, seed=42)
    label_model = labels.fit(train)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=label_model.labels)
    return Pipeline(stages=[label_model, features, tree, back])


def grade_from_scores(lines: DataFrame, seed: int = 42) -> DataFrame:
    """Fit on 80% of the labelled records and return ``line_id, grade, predicted`` for the rest."""
    # Fitting reads the rows several times (label index, tree levels,
    # scoring); materialize the parsed, de-duplicated rows once.
    rows = checkpoint(
        labelled_scores(lines).withColumn("mean_score", (F.col("score1") + F.col("score2")).cast("double") / 2)
    )
    split = in_training_split(F.col("line_id"), seed)
    train, test = rows.where(split), rows.where(~split)
    model = grade_model(train).fit(train)
    return model.transform(test).select("line_id", "grade", "predicted")


def grade_from_scores_model(spark: SparkSession, folder: str) -> DataFrame:
    return grade_from_scores(read_table(spark, folder, "student_lines"))


def _fit(known: DataFrame, part: str, rest: str) -> float:
    """The factor from 0 to 1 at which ``part`` explains most of ``rest``."""
    both, own = known.agg(F.sum(F.col(part) * F.col(rest)), F.sum(F.col(part) * F.col(part))).first()
    return min(1.0, max(0.0, both / own)) if own else 0.0


def predict_cells(train: DataFrame, wanted: DataFrame, rank: int = 8, seed: int = 42, steady: float = 10.0) -> DataFrame:
    """Add ``predicted`` to the cells ``i, j`` of ``wanted``, learned from the cells ``i, j, v`` of ``train``.

    A prediction is the overall mean, plus what the row and the column usually
    add to it, plus a rank-``rank`` factor model of what is left. ``steady``
    draws rows and columns with few cells towards the mean. A tenth of the
    cells is kept back to measure how much the two parts help; where they don't,
    the prediction stays at the mean. Unknown rows and columns add nothing.
    """
    cells = checkpoint(train.withColumn("_fit", in_training_split(F.concat_ws("\u0000", "i", "j"), seed + 1, 90)))
    fitted = cells.where("_fit")
    mean, spread = fitted.agg(F.avg("v"), F.stddev_pop("v")).first()
    if mean is None:
        return wanted.withColumn("predicted", F.lit(None).cast("double"))
    adds = F.sum(F.col("v") - F.lit(mean)) / (F.count(F.lit(1)) + F.lit(steady))
    lines = [  # labels of any text, numbered for the factor model
        checkpoint(rank_ascending(fitted.groupBy(c).agg(adds.alias(f"_{c}_adds")), c, f"_{c}_id")) for c in ("i", "j")
    ]

    def place(df: DataFrame) -> DataFrame:
        placed = df.join(lines[0], "i", "left").join(lines[1], "j", "left")
        usual = F.coalesce("_i_adds", F.lit(0.0)) + F.coalesce("_j_adds", F.lit(0.0))
        return placed.withColumn("_usual", usual).withColumns({c: F.coalesce(c, F.lit(-1)) for c in ("_i_id", "_j_id")})

    left = (F.col("v") - F.lit(mean) - F.col("_usual")) / F.lit(spread or 1.0)
    als = ALS(rank=rank, regParam=0.1, userCol="_i_id", itemCol="_j_id", ratingCol="_left", coldStartStrategy="nan", seed=seed)
    model = als.fit(place(fitted).select("_i_id", "_j_id", left.cast("float").alias("_left")))

    def parts(df: DataFrame) -> DataFrame:
        factors = F.nanvl(F.col("prediction").cast("double"), F.lit(0.0)) * F.lit(spread or 1.0)
        return model.transform(place(df)).withColumn("_factors", factors)

    known = checkpoint(parts(cells.where("not _fit")).withColumn("_rest", F.col("v") - F.lit(mean)))
    usual = _fit(known, "_usual", "_rest")
    factors = _fit(known.withColumn("_rest", F.col("_rest") - usual * F.col("_usual")), "_factors", "_rest")
    predicted = F.lit(mean) + usual * F.col("_usual") + factors * F.col("_factors")
    return parts(wanted).select(*wanted.columns, predicted.alias("predicted"))


def blank_cells(cells: DataFrame, columns: int = 10) -> DataFrame:
    """``i, j``: every row's missing cells in the ``columns`` fullest columns."""
    fullest = cells.groupBy("j").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), "j").limit(columns)
    labels = F.array(*(F.lit(r["j"]) for r in fullest.collect())).cast("array<string>")
    return cells.select("i").distinct().withColumn("j", F.explode(labels)).join(cells, ["i", "j"], "left_anti")


def low_rank_predictions(cells: DataFrame, seed: int = 42) -> DataFrame:
    """``i, j, v, predicted``: a tenth of the cells, which the model never saw, and blank cells, whose ``v`` is null."""
    cells = checkpoint(cells.select("i", "j", "v"))
    split = in_training_split(F.concat_ws("\u0000", "i", "j"), seed, 90)
    blank = blank_cells(cells).withColumn("v", F.lit(None).cast(cells.schema["v"].dataType))
    return predict_cells(cells.where(split), cells.where(~split).unionByName(blank), seed=seed)


def matrix_low_rank_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out and missing cells of the summed coordinate matrix, predicted by a factor model."""
    return low_rank_predictions(coordinate_matrix_sum(spark, folder))
