"""Train/test split and iteration limit shared by the fitted models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TEST_SPLIT_MODULUS = 5
# Spark estimators need a maxIter. With this value, only the convergence tolerance stops training.
UNLIMITED_ITERATIONS = 2**31 - 1


def split_by_id(id_col: str, label_col: str, unlabelled_split: str) -> Column:
    """Assign every fifth id to 'test' and the rest to 'train'. Rows with a null label get ``unlabelled_split``.

    Splitting by id keeps each row's assignment stable across snapshots.
    """
    is_test = F.col(id_col) % TEST_SPLIT_MODULUS == 0
    return (
        F.when(F.col(label_col).isNull(), unlabelled_split)
        .when(is_test, "test")
        .otherwise("train")
    )
