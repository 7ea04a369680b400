"""Parsers for the listing spec strings (RAM, weight, clock, storage, resolution) and the
text patterns that label processor and graphics families.

Two parsing conventions exist. The strict one matches the unit case-sensitively, directly
after the number (``8GB`` but not ``8 GB`` or ``8gb``), which is how the spec extractors read
the raw strings. The lenient one ignores case and blanks (``8 GB``, ``8gb``, ``2.1 kg``), used
for the model features so that odd spellings still give a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import extract_category, extract_flag, extract_number, number_before


def ram_gb_strict(ram: Column) -> Column:
    """Integer directly before 'GB' (case-sensitive); null when absent."""
    return number_before(ram, "GB", integer=True)


def weight_kg_strict(weight: Column) -> Column:
    """Decimal number directly before 'kg' (case-sensitive); null when absent."""
    return number_before(weight, "kg")


def cpu_ghz_strict(cpu: Column) -> Column:
    return number_before(cpu, "GHz")


def lenient(c: Column, unit: str) -> Column:
    """Number before ``unit`` ignoring case and blanks; null when absent."""
    return number_before(c, unit, ignore_case=True, allow_space=True)


def lenient_specs(df: DataFrame) -> DataFrame:
    """Add ``ram_gb``, ``weight_kg`` and ``cpu_ghz`` parsed leniently."""
    return df.withColumns(
        {
            "ram_gb": lenient(F.col("ram"), "GB"),
            "weight_kg": lenient(F.col("weight"), "kg"),
            "cpu_ghz": lenient(F.col("cpu"), "GHz"),
        }
    )


def storage_gb(memory: Column, default: float = 0.0) -> Column:
    """Storage size in GB from the first size written directly before 'GB' or 'TB' (a TB size
    counts 1024 GB); ``default`` when neither occurs."""
    first = r"(\d+(?:\.\d+)?)(GB|TB)"
    number = extract_number(memory, first, None)
    unit = F.regexp_extract(memory, first, 2)
    return F.coalesce(F.when(unit == "TB", number * F.lit(1024.0)).otherwise(number), F.lit(default))


def spec_numbers(df: DataFrame, id_col: str = "listing_id") -> DataFrame:
    """The numeric specs read strictly from the raw strings, 0 where a spec is absent."""
    return df.select(
        F.col(id_col),
        extract_number(F.col("ram"), r"(\d+)GB").alias("ram_gb"),
        extract_number(F.col("weight"), r"(\d+(?:\.\d+)?)kg").alias("weight_kg"),
        extract_number(F.col("cpu"), r"(\d+(?:\.\d+)?)GHz").alias("cpu_ghz"),
        storage_gb(F.col("memory")).alias("storage_gb"),
        extract_number(F.col("screenresolution"), r"(\d+)x\d+").alias("res_w"),
        extract_number(F.col("screenresolution"), r"\d+x(\d+)").alias("res_h"),
    )


# Processor classes in priority order, each with the substrings (any case) that select it.
CPU_CLASSES = [
    ("high", ["v9", "v7", "ryza 9", "ryza 7"]),
    ("mid", ["v5", "ryza 5"]),
    ("entry", ["v3", "ryza 3", "celera", "pentix"]),
]

# Graphics classes in priority order, each with the substrings (any case) that select it.
GPU_CLASSES = [
    ("dedicated", ["forcegt", "quadra", "rx "]),
    ("integrated", ["graphics", "radix"]),
]


def cpu_class(cpu: Column) -> Column:
    return extract_category(cpu, CPU_CLASSES, "Other")


def gpu_class(gpu: Column) -> Column:
    return extract_category(gpu, GPU_CLASSES, "Other")


# Flags read from the listing text: (output name, source column, substrings in any case).
PANEL_FLAGS = [
    ("ips", "screenresolution", ["ips"]),
    ("touchscreen", "screenresolution", ["touchscreen"]),
    ("ssd", "memory", ["ssd"]),
    ("hdd", "memory", ["hdd"]),
    ("flash", "memory", ["flash", "emmc"]),
]


def panel_flags(df: DataFrame, id_col: str = "listing_id") -> DataFrame:
    return df.select(F.col(id_col), *[extract_flag(F.col(src), needles).alias(name) for name, src, needles in PANEL_FLAGS])
