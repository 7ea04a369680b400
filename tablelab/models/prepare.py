"""Model inputs for the listing price models: which specs are parsed, filled and encoded, fitted
on training rows only and kept as saveable stages."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.models.stages import FillNulls, ListingSpecs, OneHotLevels, stage
from tablelab.operators.encoding import levels_by_column
from tablelab.operators.split import train_test_split
from tablelab.session import ensure_checkpoint_dir


@dataclass
class FeatureSpec:
    """Which listing columns become model features and how."""

    lenient: list[str] = field(default_factory=list)
    strict_ram: bool = False
    brand: bool = False
    indicators: dict[str, tuple[str, str]] = field(default_factory=dict)
    numeric: list[str] = field(default_factory=list)
    categorical: list[str] = field(default_factory=list)

    def parser(self):
        return stage(ListingSpecs, {"lenient": self.lenient, "strict_ram": self.strict_ram, "brand": self.brand,
                                    "indicators": {k: list(v) for k, v in self.indicators.items()}})


# Linear price model: screen size and RAM (strict parse), plus status indicators.
LINEAR_SPEC = FeatureSpec(
    strict_ram=True,
    indicators={"is_refurbished": ("status", "Refurbished"), "is_used": ("status", "Used")},
    numeric=["inches", "ram_gb", "is_refurbished", "is_used"],
)

# Tree models: four parsed specs and four categories.
TREE_SPEC = FeatureSpec(
    lenient=["ram_gb", "weight_kg", "cpu_ghz"],
    numeric=["inches", "ram_gb", "weight_kg", "cpu_ghz"],
    categorical=["typename", "status", "opsys", "storage_type"],
)

# The whole training run: parsed specs, normalised brand and six categories.
RUN_SPEC = FeatureSpec(
    lenient=["ram_gb", "weight_kg", "cpu_ghz"],
    brand=True,
    numeric=["inches", "ram_gb", "weight_kg", "cpu_ghz"],
    categorical=["brand", "typename", "opsys", "status", "storage_type", "touch"],
)

MODEL_COLUMNS = ["listing_id", "seller_id", "company", "typename", "inches", "cpu", "ram", "memory", "storage_type",
                 "gpu", "opsys", "weight", "status", "touch", "screenresolution", "price"]


@dataclass
class Prepared:
    """Split and encoded rows (``split`` column, feature columns, ``label``), the fitted feature
    stages and the ordered feature names."""

    data: DataFrame
    stages: PipelineModel
    features: list[str]

    @property
    def train(self) -> DataFrame:
        return self.data.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.data.filter(F.col("split") == "test")


def fit_feature_stages(train: DataFrame, spec: FeatureSpec, with_vector: bool = False) -> tuple[PipelineModel, list[str]]:
    """Fit fill values (training means) and levels (training values, sorted) on training rows."""
    parser = spec.parser()
    parsed = parser.transform(train)
    numeric = [c for c in spec.numeric if c not in spec.indicators]
    means = parsed.agg(*[F.avg(c).alias(c) for c in numeric]).first() if numeric else {}
    fills = {c: (float(means[c]) if means[c] is not None else 0.0) for c in numeric}
    levels = levels_by_column(parsed, spec.categorical)
    stages = [parser, stage(FillNulls, fills), stage(OneHotLevels, levels)]
    names = list(spec.numeric) + [f"{c}_{lv}" for c in spec.categorical for lv in levels[c]]
    if with_vector:
        stages.append(VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep"))
    return PipelineModel(stages), names


def split_listings(clean: DataFrame, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    """Priced clean listings with a seeded 'split' column. They are written to the checkpoint folder
    first, so that neither the split nor any later fit cleans them again."""
    priced = clean.filter(F.col("price").isNotNull()).select(*[c for c in MODEL_COLUMNS if c in clean.columns])
    ensure_checkpoint_dir(clean.sparkSession)
    return train_test_split(priced.checkpoint(eager=True), "listing_id", test_size, seed)


def prepare(clean: DataFrame, spec: FeatureSpec, with_vector: bool = False, split: DataFrame | None = None) -> Prepared:
    """Split, parsed and encoded rows. Those with a feature vector are read many times by the models
    that need one, so they are written to the checkpoint folder once."""
    split = split if split is not None else split_listings(clean)
    stages, names = fit_feature_stages(split.filter(F.col("split") == "train"), spec, with_vector)
    data = stages.transform(split).withColumn("label", F.col("price").cast("double"))
    return Prepared(data.checkpoint() if with_vector else data, stages, names)
