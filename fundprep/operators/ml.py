"""The cleaners as Spark ML stages.

Each stage is a thin ``Transformer`` (or ``Estimator`` and ``Model`` where a
shape is measured from data) over the native Column functions, so a recipe
can be fitted, saved, reloaded and applied like any Spark ML pipeline, and
mixed with Spark's own stages. Fitting a decimal parser is one aggregate;
applying any stage is a projection.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from fundprep.functions import numbers as N
from fundprep.functions.recode import recode, recode_join
from fundprep.functions.text import title_fold
from fundprep.operators.infer import measure_shape


def with_accessors(stage: type) -> type:
    """Gives a stage ``getX`` and ``setX`` for every parameter without them."""

    def accessors(name: str) -> dict:
        title = name[0].upper() + name[1:]
        return {f"get{title}": lambda self: self.getOrDefault(name),
                f"set{title}": lambda self, value: self._set(**{name: value})}

    for name in [n for n in dir(stage) if isinstance(getattr(stage, n), Param)]:
        for method, function in accessors(name).items():
            if not hasattr(stage, method):
                setattr(stage, method, function)
    return stage


@with_accessors
class ValueMapper(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                  DefaultParamsWritable):
    """Recode whole values through a dictionary: a short one held by the stage
    (JSON list of pairs, so a NULL key can be stored), or a table of any size."""

    mapping = Param(Params._dummy(), "mapping", "JSON list of [from, to] pairs",
                    typeConverter=TypeConverters.toString)
    dictionary = Param(Params._dummy(), "dictionary", "Parquet folder of (from_value, to_value), instead of mapping",
                       typeConverter=TypeConverters.toString)
    onMissing = Param(Params._dummy(), "onMissing", "error, null or keep",
                      typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, mapping=None, dictionary=None, onMissing="error"):
        super().__init__()
        self._setDefault(onMissing="error")
        self.setParams(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCol=None, outputCol=None, mapping=None, dictionary=None, onMissing="error"):
        return self._set(**self._input_kwargs)

    @staticmethod
    def encode(mapping: dict) -> str:
        return json.dumps(sorted(mapping.items(), key=lambda kv: (kv[0] is None, kv[0] or "")))

    def _transform(self, df: DataFrame) -> DataFrame:
        if self.isDefined(self.dictionary):
            return recode_join(df, self.getInputCol(), self.getOutputCol(),
                               df.sparkSession.read.parquet(self.getOrDefault(self.dictionary)),
                               self.getOrDefault(self.onMissing))
        pairs = dict((k, v) for k, v in json.loads(self.getOrDefault(self.mapping)))
        return df.withColumn(self.getOutputCol(),
                             recode(self.getInputCol(), pairs, self.getOrDefault(self.onMissing)))


@with_accessors
class TitleFolder(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                  DefaultParamsWritable):
    capLength = Param(Params._dummy(), "capLength", "longest word left as it is",
                      typeConverter=TypeConverters.toInt)
    sep = Param(Params._dummy(), "sep", "word separator", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, capLength=3, sep=" "):
        super().__init__()
        self._setDefault(capLength=3, sep=" ")
        self.setParams(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCol=None, outputCol=None, capLength=3, sep=" "):
        return self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), title_fold(
            self.getInputCol(), self.getOrDefault(self.capLength), self.getOrDefault(self.sep)))


class _DecimalParams(HasInputCol, HasOutputCol):
    groupChars = Param(Params._dummy(), "groupChars", "grouping characters to delete",
                       typeConverter=TypeConverters.toString)
    decimalMark = Param(Params._dummy(), "decimalMark", "decimal mark",
                        typeConverter=TypeConverters.toString)
    precision = Param(Params._dummy(), "precision", "decimal precision",
                      typeConverter=TypeConverters.toInt)
    scale = Param(Params._dummy(), "scale", "decimal scale", typeConverter=TypeConverters.toInt)


@with_accessors
class DecimalParserModel(Model, _DecimalParams, DefaultParamsReadable, DefaultParamsWritable):
    """Parses text into the fitted ``decimal(precision, scale)``."""

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, groupChars="", decimalMark=".",
                 precision=10, scale=0):
        super().__init__()
        self._setDefault(groupChars="", decimalMark=".")
        self._set(**self._input_kwargs)

    def type_name(self) -> str:
        return f"decimal({self.getOrDefault(self.precision)},{self.getOrDefault(self.scale)})"

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), N.parse_decimal(
            self.getInputCol(), self.getOrDefault(self.precision), self.getOrDefault(self.scale),
            self.getOrDefault(self.groupChars), self.getOrDefault(self.decimalMark)))


@with_accessors
class DecimalParser(Estimator, _DecimalParams, DefaultParamsReadable, DefaultParamsWritable):
    """Measures the narrowest decimal type of a text column when fitted; a
    given precision or scale is kept, the other is measured."""

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, groupChars="", decimalMark=".",
                 precision=None, scale=None):
        super().__init__()
        self._setDefault(groupChars="", decimalMark=".")
        self.setParams(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCol=None, outputCol=None, groupChars="", decimalMark=".",
                  precision=None, scale=None):
        return self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> DecimalParserModel:
        given_p = self.getOrDefault(self.precision) if self.isDefined(self.precision) else None
        given_s = self.getOrDefault(self.scale) if self.isDefined(self.scale) else None
        if given_p is None or given_s is None:
            norm = N.normalize_number(self.getInputCol(), self.getOrDefault(self.groupChars),
                                      self.getOrDefault(self.decimalMark))
            p, s, _ = measure_shape(df, norm)
            if given_s is not None:
                p, s = p - s + given_s, given_s
            if given_p is not None:
                p = given_p
        else:
            p, s = given_p, given_s
        return DecimalParserModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
                                  groupChars=self.getOrDefault(self.groupChars),
                                  decimalMark=self.getOrDefault(self.decimalMark),
                                  precision=p, scale=s)
