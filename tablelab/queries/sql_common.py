"""SQL fragments shared by the expected-result SQL of the queries (DuckDB dialect, tables registered
as views under their own names)."""

_LISTING_STRING_COLUMNS = [
    "company", "typename", "screenresolution", "touch", "cpu", "ram", "memory", "storage_type", "gpu", "opsys",
    "weight", "status", "description",
]


def _blank(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^\\s*$') THEN NULL ELSE {c} END AS {c}"


# Clean listings: one row per listing_id, NaN and blank strings as null.
CLEAN_LISTINGS_CTE = (
    "clean AS (SELECT DISTINCT ON (listing_id) listing_id, seller_id, listed_at, ingested_at, "
    + _blank("company") + ", " + _blank("typename") + ", "
    + "CASE WHEN isnan(inches) THEN NULL ELSE inches END AS inches, "
    + ", ".join(_blank(c) for c in _LISTING_STRING_COLUMNS[2:])
    + ", CASE WHEN isnan(price) THEN NULL ELSE price END AS price FROM listings)"
)

# Specs parsed leniently (any case, blanks allowed between number and unit).
PARSED_SPECS_CTE = (
    "specs AS (SELECT *, "
    "TRY_CAST(NULLIF(regexp_extract(ram, '(?i)(\\d+(?:\\.\\d+)?)\\s*GB', 1), '') AS DOUBLE) AS ram_gb, "
    "TRY_CAST(NULLIF(regexp_extract(weight, '(?i)(\\d+(?:\\.\\d+)?)\\s*kg', 1), '') AS DOUBLE) AS weight_kg, "
    "TRY_CAST(NULLIF(regexp_extract(cpu, '(?i)(\\d+(?:\\.\\d+)?)\\s*GHz', 1), '') AS DOUBLE) AS cpu_ghz "
    "FROM clean)"
)
