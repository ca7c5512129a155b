"""Model input vectors: one-hot categories and standardised numbers.

The values of the categorical columns in the training rows form a stored
dictionary, which gives each value its slot. Rows are joined with it, so no
list of values passes through the driver or a plan, and a column may have
millions of them. Only the numbers' means and deviations reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.ranking import number_rows
from lotline.plans import spec
from lotline.sources.tables import materialize


@dataclass(frozen=True)
class FeatureSpec:
    categorical: tuple[str, ...] = tuple(spec.CATEGORICAL_FEATURES)
    numeric: tuple[str, ...] = tuple(spec.NUMERIC_FEATURES)
    target: str = spec.TARGET


@dataclass
class FeatureEncoding:
    """Fitted encoding: slots of values by column and code point, then one slot for each number."""

    spec: FeatureSpec
    dictionary: DataFrame      # feature (place in the spec), value, slot from 0
    n_values: int
    mean: dict[str, float | None]
    std: dict[str, float | None]

    @property
    def size(self) -> int:
        return self.n_values + len(self.spec.numeric)

    def scaled(self, c: str) -> Column:
        mean, std = self.mean[c], self.std[c]
        x = F.col(c).cast("double")
        value = F.lit(0.0) if mean is None or not std else (x - F.lit(mean)) / F.lit(std)
        # A missing number takes the training mean, i.e. 0 after centring.
        return F.coalesce(F.when(x.isNotNull() & ~F.isnan(x), value), F.lit(0.0))

    def transform(self, df: DataFrame, out: str = "features", sparse: bool = False) -> DataFrame:
        """``df`` with the column ``out``: all slots as an array or, if ``sparse``, places (``at``) and their ``value``.

        A category without a slot is all zeros; a sparse row gives it the
        place after the last slot.
        """
        slots = [f"__slot_{k}" for k in range(len(self.spec.categorical))]
        joined = df
        for k, c in enumerate(self.spec.categorical):
            values = self.dictionary.filter(F.col("feature") == k).select(F.col("value").alias(f"__value_{k}"), F.col("slot").alias(slots[k]))
            joined = joined.join(values, joined[c] == values[f"__value_{k}"], "left")
        numbers = F.array(*[self.scaled(c) for c in self.spec.numeric]).cast("array<double>")
        if sparse:
            known = [F.coalesce(F.col(slot), F.lit(self.size)).cast("int") for slot in slots]
            at = F.array(*known, *[F.lit(self.n_values + k) for k in range(len(self.spec.numeric))])
            encoded = F.struct(at.alias("at"), F.concat(F.array_repeat(F.lit(1.0), len(slots)), numbers).alias("value"))
        else:
            # Slots rise from one category to the next, so the zeros between them are laid in runs.
            runs, last = [], F.lit(-1)
            for slot in map(F.col, slots):
                run = F.concat(F.array_repeat(F.lit(0.0), (slot - last - 1).cast("int")), F.array(F.lit(1.0)))
                runs.append(F.when(slot.isNotNull(), run).otherwise(F.array().cast("array<double>")))
                last = F.coalesce(slot, last)
            hot = F.concat(*runs, F.array_repeat(F.lit(0.0), (F.lit(self.n_values - 1) - last).cast("int")))
            encoded = F.concat(hot, numbers)
        return joined.select(*[df[c] for c in df.columns if c != out], encoded.alias(out))


def fit_encoding(train: DataFrame, feature_spec: FeatureSpec = FeatureSpec(), drop_first: bool = False) -> FeatureEncoding:
    """Fit slots and scaling statistics on ``train`` rows; ``drop_first`` leaves out each column's first value."""
    stats = [F.lit(0).alias("none")]
    for c in feature_spec.numeric:
        x = F.col(c).cast("double")
        valid = F.when(x.isNotNull() & ~F.isnan(x), x)
        stats += [F.avg(valid).alias(f"mean_{c}"), F.stddev_pop(valid).alias(f"std_{c}")]
    row = train.agg(*stats).first()

    pairs = F.array(*[F.struct(F.lit(k).alias("feature"), F.col(c).cast("string").alias("value")) for k, c in enumerate(feature_spec.categorical)])
    values = train.select(F.inline(pairs)).filter("value IS NOT NULL").distinct()
    if drop_first:
        values = values.join(values.groupBy("feature").agg(F.min("value").alias("first")), "feature").filter("value != first").drop("first")
    numbered = number_rows(values, [F.col("feature"), F.col("value")], "place")
    dictionary = materialize(numbered.select("feature", "value", F.col("place").alias("slot")), "feature-slots")
    return FeatureEncoding(feature_spec, dictionary, dictionary.count(), {c: row[f"mean_{c}"] for c in feature_spec.numeric},
                           {c: row[f"std_{c}"] for c in feature_spec.numeric})
