"""Feature-vector stages: zone index, one-hot zone, assemblers and scalers.

Tree models see the zone as one categorical index; the linear model sees it one-hot
encoded and scaled; the kernel and neural models see it as a plain number, with all
13 inputs standardised on training rows.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.config import FeatureSpec

SPEC = FeatureSpec()

ZONE_IDX = "zone_idx"
ZONE_OHE = "zone_ohe"
TREE_FEATURES = "features"
LINEAR_RAW = "linear_raw"
DENSE_RAW = "dense_raw"
ZSCORED = "z"


def zone_indexer(spec: FeatureSpec = SPEC) -> StringIndexer:
    """Zones as decimal text, indexed by descending training frequency (ties by text);
    unseen and NULL zones get the extra index L."""
    return StringIndexer(
        inputCol=spec.zone, outputCol=ZONE_IDX, handleInvalid="keep", stringOrderType="frequencyDesc"
    )


def zone_one_hot() -> OneHotEncoder:
    """Width L + 1: one position per training zone, the last for unseen or NULL zones."""
    return OneHotEncoder(inputCol=ZONE_IDX, outputCol=ZONE_OHE, handleInvalid="keep", dropLast=True)


def tree_assembler(spec: FeatureSpec = SPEC) -> VectorAssembler:
    """[zone_idx, 12 numerics]; rows with a NULL or NaN input are skipped."""
    return VectorAssembler(
        inputCols=[ZONE_IDX, *spec.numeric_features], outputCol=TREE_FEATURES, handleInvalid="skip"
    )


def linear_assembler(spec: FeatureSpec = SPEC, output: str = LINEAR_RAW) -> VectorAssembler:
    """[zone_ohe (L + 1), 12 numerics]; rows with a NULL or NaN input are skipped."""
    return VectorAssembler(inputCols=[ZONE_OHE, *spec.numeric_features], outputCol=output, handleInvalid="skip")


def linear_scaler(input_col: str = LINEAR_RAW, output: str = TREE_FEATURES) -> StandardScaler:
    """Divide each position by its training sample standard deviation, no centring
    (0.0 where the deviation is 0)."""
    return StandardScaler(inputCol=input_col, outputCol=output, withMean=False, withStd=True)


def dense_assembler(spec: FeatureSpec = SPEC) -> VectorAssembler:
    """[zone as a number, 12 numerics]; rows with a NULL or NaN input are skipped."""
    return VectorAssembler(
        inputCols=[f"{spec.zone}_num", *spec.numeric_features], outputCol=DENSE_RAW, handleInvalid="skip"
    )


class ZScaler(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Standardise a vector column by training means and population deviations.

    A position whose deviation is 0 is divided by 1.  The statistics are one
    distributed aggregate; only the 2 × width numbers reach the driver."""

    @keyword_only
    def __init__(self, inputCol: str = DENSE_RAW, outputCol: str = ZSCORED):
        super().__init__()
        self._setDefault(inputCol=DENSE_RAW, outputCol=ZSCORED)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ZScalerModel":
        arr = vector_to_array(F.col(self.getInputCol()))
        width = len(dataset.select(arr.alias("a")).first()["a"])
        aggs = []
        for j in range(width):
            aggs += [F.avg(arr[j]).alias(f"m{j}"), F.stddev_pop(arr[j]).alias(f"s{j}")]
        row = dataset.agg(*aggs).first()
        means = [float(row[f"m{j}"]) for j in range(width)]
        stds = [float(row[f"s{j}"]) if row[f"s{j}"] else 1.0 for j in range(width)]
        model = ZScalerModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(), means=means, stds=stds)
        return model


class ZScalerModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "training means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "training deviations (1 where 0)", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol: str = DENSE_RAW, outputCol: str = ZSCORED, means=None, stds=None):
        super().__init__()
        self._setDefault(inputCol=DENSE_RAW, outputCol=ZSCORED)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = self.getOrDefault(self.means)
        stds = self.getOrDefault(self.stds)
        arr = vector_to_array(F.col(self.getInputCol()))
        z = F.array(*[(arr[j] - F.lit(m)) / F.lit(s) for j, (m, s) in enumerate(zip(means, stds))])
        return dataset.withColumn(self.getOutputCol(), array_to_vector(z))
