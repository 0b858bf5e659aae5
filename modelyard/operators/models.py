"""Classifiers and their outputs as columns."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.operators.prep import SPLIT_SEED


def logistic_regression(reg_param: float = 0.0, tol: float = 1e-6, max_iter: int = 100,
                        features_col: str = "features") -> LogisticRegression:
    """Binary logistic regression with intercept and standardisation, threshold 0.5."""
    return LogisticRegression(featuresCol=features_col, labelCol="label", regParam=reg_param,
                              elasticNetParam=0.0, standardization=True, fitIntercept=True,
                              threshold=0.5, tol=tol, maxIter=max_iter, family="binomial")


def decision_tree(max_depth: int) -> DecisionTreeClassifier:
    """Gini classification tree with 32 bins, one row per node at least, fixed seed."""
    return DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth,
                                  impurity="gini", maxBins=32, minInstancesPerNode=1,
                                  seed=SPLIT_SEED)


def positive_probability(col: str = "probability") -> Column:
    """Probability of class 1 from a probability vector."""
    return vector_to_array(F.col(col))[1]


def margin(col: str = "rawPrediction") -> Column:
    """The linear score of a binary logistic model (rawPrediction is [-m, m])."""
    return vector_to_array(F.col(col))[1]
