"""Pipeline stages that can be saved and loaded with a ``PipelineModel``.

They carry their fitted state (fill values, levels, coefficients) as JSON parameters, so a
saved model holds every feature step it was trained with and scores new rows the same way.
"""

from __future__ import annotations

import json

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import qcol
from tablelab.functions.specs import lenient, ram_gb_strict


class _JsonStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    spec = Param(Params._dummy(), "spec", "JSON state of the stage", typeConverter=TypeConverters.toString)

    def __init__(self, spec: str = "{}"):
        super().__init__()
        self._setDefault(spec="{}")
        self._set(spec=spec)

    @property
    def state(self) -> dict:
        return json.loads(self.getOrDefault(self.spec))


class ListingSpecs(_JsonStage):
    """Parse numeric specs out of the listing strings.

    State: {"lenient": [names...], "strict_ram": bool, "brand": bool}. Lenient names among
    ram_gb, weight_kg, cpu_ghz are read ignoring case and blanks; ``strict_ram`` reads ram_gb as
    the integer directly before 'GB'; ``brand`` adds the trimmed, lower-cased company.
    """

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.state
        units = {"ram_gb": ("ram", "GB"), "weight_kg": ("weight", "kg"), "cpu_ghz": ("cpu", "GHz")}
        cols = {}
        for name in s.get("lenient", []):
            src, unit = units[name]
            cols[name] = lenient(F.col(src), unit)
        if s.get("strict_ram"):
            cols["ram_gb"] = ram_gb_strict(F.col("ram"))
        if s.get("brand"):
            cols["brand"] = F.lower(F.trim(F.col("company")))
        for name, (col, value) in s.get("indicators", {}).items():
            cols[name] = F.coalesce((qcol(col) == F.lit(value)).cast("double"), F.lit(0.0))
        return df.withColumns(cols)


class FillNulls(_JsonStage):
    """Replace nulls with fitted values. State: {column: value}."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.coalesce(qcol(c), F.lit(v)) for c, v in self.state.items()})


class OneHotLevels(_JsonStage):
    """One int column ``{c}_{level}`` per fitted level; a null or unseen value is all zeros.
    State: {column: [levels...]}."""

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = {}
        for c, levels in self.state.items():
            for lv in levels:
                cols[f"{c}_{lv}"] = F.coalesce((qcol(c).cast("string") == F.lit(lv)).cast("int"), F.lit(0))
        return df.withColumns(cols)


class StandardizeColumns(_JsonStage):
    """(x - mean) / std with fitted statistics. State: {column: [mean, std]}; std 0 gives 0."""

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = {}
        for c, (m, s) in self.state.items():
            cols[c] = F.lit(0.0) if not s else (qcol(c) - F.lit(m)) / F.lit(s)
        return df.withColumns(cols)


class LinearPredictor(_JsonStage):
    """intercept + sum(w_i * x_i) as a column. State: {"features": [...], "theta": [...],
    "output": name}."""

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.state
        out = F.lit(float(s["theta"][0]))
        for f, w in zip(s["features"], s["theta"][1:]):
            out = out + F.lit(float(w)) * qcol(f).cast("double")
        return df.withColumn(s.get("output", "prediction"), out)


def stage(cls, state: dict):
    return cls(spec=json.dumps(state, sort_keys=True))
