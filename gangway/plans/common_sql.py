"""SQL fragments shared by the jobs' DuckDB reference queries."""

from collections.abc import Iterable

from gangway.schema import MEASURES, SERVICES


def format_each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}``, and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def nan_to_null_sql(table: str, columns: Iterable[str] = MEASURES) -> str:
    replacements = format_each("CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def cells(table: str, columns: Iterable[str], as_type: str = "VARCHAR") -> str:
    """Return a subquery that unpivots ``columns`` into added ``column_name`` and ``value``."""
    select_template = f"SELECT *, '{{0}}' AS column_name, CAST({{0}} AS {as_type}) AS value FROM {table}"
    return f"({format_each(select_template, columns, ' UNION ALL ')})"


TRAIN = nan_to_null_sql("train_passengers")
TEST = nan_to_null_sql("test_passengers")
MESSAGES = f"(SELECT DISTINCT * FROM {nan_to_null_sql('passenger_feed')})"

FAMILY_ID = "left(passenger_id, 10)"
DECK = "string_split(cabin, '/')[1]"
CABIN_PART = "string_split(cabin, '/')[3]"
TOTAL_SPENDING = f"({format_each('coalesce(CAST({0} AS DOUBLE), 0)', SERVICES, ' + ')})"
AGE_CAT = """CASE WHEN age > 64 THEN 'Senior' WHEN age > 17 THEN 'Adult'
                  WHEN age > 12 THEN 'Teen' WHEN age > 0 THEN 'Child' END"""
SEGMENTS = f"{DECK} AS deck, {CABIN_PART} AS cabin_part, {AGE_CAT} AS age_cat"


def family_figures(table: str) -> str:
    return f"""
SELECT {FAMILY_ID} AS family_id, count(*) AS family_size,
       {format_each("avg({0}) AS mean_{0}_fam", SERVICES)},
       {format_each("coalesce(sum({0}), 0) AS sum_{0}_fam", SERVICES)}
FROM {table} GROUP BY 1
"""
