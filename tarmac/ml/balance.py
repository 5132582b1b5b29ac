"""Class weights to correct for class imbalance, as only about one in five flights is delayed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, struct

from tarmac.ml.frame import DELAYED, ON_TIME, is_delayed
from tarmac.ml.sampling import TEST_PERCENT, compute_test_counts
from tarmac.runtime import create_local_df
from tarmac.schemas import DOUBLE, LONG, STRING, make_struct

_CLASS_BALANCE_SCHEMA = make_struct(
    class_name=STRING,
    flights=LONG,
    share_pct=DOUBLE,
    train_flights=LONG,
    balanced_weight=DOUBLE,
    boosting_weight=DOUBLE,
)


@dataclass(frozen=True)
class ClassCounts:
    """The number of flights in each class."""

    delayed: int
    on_time: int

    @classmethod
    def of(cls, flights_df: DataFrame) -> "ClassCounts":
        return cls(*flights_df.agg(cls.aggregate()).first()[0])

    @staticmethod
    def aggregate() -> Column:
        """Return both counts as a struct column, to compute in one pass with other aggregates."""
        return struct(count_if(is_delayed()), count_if(~is_delayed()))

    @property
    def total(self) -> int:
        return self.delayed + self.on_time

    def count(self, delayed: bool) -> int:
        return self.delayed if delayed else self.on_time

    def training_part(self, test_percent: int = TEST_PERCENT) -> "ClassCounts":
        """Return the class counts of the training set after a stratified split."""
        test_counts = compute_test_counts(
            {True: self.delayed, False: self.on_time}, test_percent
        )
        return ClassCounts(
            self.delayed - test_counts[True], self.on_time - test_counts[False]
        )

    def balanced_weight(self, delayed: bool) -> float | None:
        """Return the row weight that makes each class's weights sum to half the total row count."""
        return self.total / (2 * self.count(delayed)) if self.count(delayed) else None

    def boosting_weight(self, delayed: bool) -> float:
        """Return 1 for on-time flights, and upweight delayed flights to the same total weight."""
        return self.on_time / max(self.delayed, 1) if delayed else 1.0

    def __str__(self) -> str:
        delay_rate = self.delayed / max(self.total, 1)
        return f"{self.on_time:,} on-time and {self.delayed:,} delayed flights ({delay_rate:.1%})"


def class_balance(flights_df: DataFrame, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Return the count, percentage and training weights of each class present in the data."""
    class_counts = ClassCounts.of(flights_df)
    train_counts = class_counts.training_part(test_percent)
    rows = [
        (
            class_name,
            class_counts.count(delayed),
            100 * class_counts.count(delayed) / class_counts.total,
            train_counts.count(delayed),
            train_counts.balanced_weight(delayed),
            train_counts.boosting_weight(delayed),
        )
        for class_name, delayed in ((ON_TIME, False), (DELAYED, True))
        if class_counts.count(delayed)
    ]
    return create_local_df(flights_df.sparkSession, rows, _CLASS_BALANCE_SCHEMA)
