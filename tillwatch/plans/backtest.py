"""Expanding-window backtest: split, scale, train and evaluate once per fold."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.models.base import Learner, TrainingSet
from tillwatch.models.logistic import BalancedLogistic
from tillwatch.operators.curves import Steps
from tillwatch.operators.features import derive_features, get_training_features
from tillwatch.operators.imbalance import ClassCounts
from tillwatch.operators.scaling import Scaler
from tillwatch.operators.splits import Periods, materialise_timeline
from tillwatch.operators.validation import filter_valid_rows
from tillwatch.runtime import map_concurrently, create_local_dataframe


def backtest(
    history_df: DataFrame, classifier: Learner = BalancedLogistic(), n_periods: int = 5
) -> DataFrame:
    """Backtest ``classifier`` over chronological periods of equal row count.

    Fold k fits its own scaler and model on the periods before k and tests on period k. Its
    ``auprc`` and ``roc_auc`` are null if the train or test set is missing a class.
    """
    spark = history_df.sparkSession
    folds = range(1, n_periods)
    valid_df = derive_features(filter_valid_rows(history_df))
    features = get_training_features(valid_df)
    timeline_df = materialise_timeline(valid_df)
    periods = Periods.cut(
        timeline_df, lambda n_rows: [-(-fold * n_rows // n_periods) for fold in folds]
    )
    row_counts = {
        row[:2]: row[2]
        for row in timeline_df.groupBy(periods.number(), "is_fraud").count().collect()
    }

    def get_class_counts(*period_numbers: int) -> ClassCounts:
        return ClassCounts(
            *(
                sum(row_counts.get((n, label), 0) for n in period_numbers)
                for label in (0, 1)
            )
        )

    def fit_and_score_fold(fold: int) -> DataFrame:
        train_df = valid_df.where(periods.before(fold))
        test_df = valid_df.where(periods.within(fold))
        scaler = Scaler.fit(train_df, features)
        model = classifier.fit(
            TrainingSet.of(scaler.transform(train_df), get_class_counts(*range(fold)))
        )
        return model.score(scaler.transform(test_df), "score").select(
            F.lit(fold), "is_fraud", "score"
        )

    fold_counts = {
        fold: (get_class_counts(*range(fold)), get_class_counts(fold)) for fold in folds
    }
    valid_folds = [
        fold for fold in folds if all(counts.has_both for counts in fold_counts[fold])
    ]
    empty_df = create_local_dataframe(spark, [], "fold int, is_fraud int, score double")
    scores_df = reduce(
        DataFrame.union,
        map_concurrently(spark, fit_and_score_fold, valid_folds),
        empty_df,
    )
    return create_local_dataframe(
        spark,
        (
            (fold, train.n_rows, train.n_frauds, test.n_rows, test.n_frauds)
            for fold, (train, test) in fold_counts.items()
        ),
        "fold int, train_rows bigint, train_frauds bigint, test_rows bigint, test_frauds bigint",
    ).join(
        Steps.of(scores_df, ["fold"]).summary().select("fold", "auprc", "roc_auc"),
        "fold",
        "left",
    )
