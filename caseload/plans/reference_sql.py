"""SQL fragments shared by the DuckDB reference queries.

The fragments spell out in plain SQL the parsing rules that the Spark code expresses
with ``caseload.functions``; they are used only to check results.
"""

from __future__ import annotations


def reports(columns: str, periods: tuple[tuple[str, str], ...] = (("2010s", "incidents_2010s"), ("2020s", "incidents_2020s"))) -> str:
    """Both period tables stacked by column name with a ``source`` column."""
    parts = [f"SELECT {columns}, '{src}' AS source FROM {table}" for src, table in periods]
    return "(" + " UNION ALL ".join(parts) + ")"


def strict_ts(c: str) -> str:
    """Full ``MM/dd/yyyy hh:mm:ss AM/PM`` timestamp of trimmed text, else null."""
    return (
        f"CASE WHEN regexp_full_match(trim({c}), "
        f"'[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AaPp][Mm]') "
        f"THEN try_strptime(trim({c}), '%m/%d/%Y %I:%M:%S %p') END"
    )


def padded_date(c: str) -> str:
    """Bare ``MM/dd/yyyy`` date of trimmed text at midnight, else null."""
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN try_strptime(trim({c}), '%m/%d/%Y') END"
    )


def either_ts(c: str) -> str:
    return f"coalesce({strict_ts(c)}, {padded_date(c)})"


def strict_year(c: str) -> str:
    return f"CAST(year({strict_ts(c)}) AS INTEGER)"


def lenient_year(c: str) -> str:
    tok = f"split_part(trim({c}), ' ', 1)"
    bare = (
        f"CASE WHEN regexp_full_match({tok}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_strptime({tok}, '%m/%d/%Y') END"
    )
    return f"CAST(year(coalesce({strict_ts(c)}, {bare})) AS INTEGER)"


def whole_age(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN try_cast(trim({c}) AS INTEGER) END"


def age_group(c: str, missing: str | None) -> str:
    miss = "NULL" if missing is None else f"'{missing}'"
    a = whole_age(c)
    return (
        f"CASE WHEN ({a}) IS NULL THEN {miss} WHEN ({a}) < 18 THEN 'Kids' "
        f"WHEN ({a}) < 25 THEN 'Young Adults' WHEN ({a}) < 65 THEN 'Adults' ELSE 'Elders' END"
    )


def closed(c: str, empty_is_open: bool = False) -> str:
    extra = f" AND trim({c}) <> ''" if empty_is_open else ""
    return f"coalesce(trim({c}) IS NOT NULL AND trim({c}) NOT IN ('UNK', 'Invest Cont'){extra}, false)"


def number(c: str) -> str:
    return f"try_cast(trim({c}) AS DOUBLE)"


def money(c: str) -> str:
    return f"try_cast(trim(replace(replace({c}, '$', ''), ',', '')) AS DOUBLE)"


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    s1 = f"sin((radians({lat2}) - radians({lat1})) / 2)"
    s2 = f"sin((radians({lon2}) - radians({lon1})) / 2)"
    a = f"({s1} * {s1} + cos(radians({lat1})) * cos(radians({lat2})) * {s2} * {s2})"
    return f"(12742.0 * asin(least(sqrt({a}), 1.0)))"


def located(lat: str, lon: str) -> str:
    return (
        f"({number(lat)} IS NOT NULL AND {number(lon)} IS NOT NULL "
        f"AND NOT ({number(lat)} = 0 AND {number(lon)} = 0))"
    )


def tokens(c: str) -> str:
    """Blank-separated non-empty tokens of text, as a list."""
    return f"list_filter(string_split_regex({c}, ' +'), lambda t: t <> '')"


def code_part(c: str) -> str:
    return f"trim(CASE WHEN strpos({c}, ' ') = 0 THEN {c} ELSE substr({c}, 1, strpos({c}, ' ') - 1) END)"


def description_part(c: str) -> str:
    return f"CASE WHEN strpos({c}, ' ') > 0 THEN trim(substr({c}, strpos({c}, ' ') + 1)) END"


WEAPON_CODES = (
    "(SELECT DISTINCT code AS mo_code FROM (SELECT "
    + code_part("value")
    + " AS code, lower("
    + description_part("value")
    + ") AS d FROM mo_code_lines) WHERE code <> '' AND "
    "regexp_matches(d, '(^|[^\\p{L}\\p{Nd}_])(gun|weapon)([^\\p{L}\\p{Nd}_]|$)'))"
)

STATIONS = (
    "(SELECT division, try_cast(trim(y) AS DOUBLE) AS s_lat, try_cast(trim(x) AS DOUBLE) AS s_lon "
    "FROM police_stations WHERE try_cast(trim(y) AS DOUBLE) IS NOT NULL AND try_cast(trim(x) AS DOUBLE) IS NOT NULL)"
)


def nearest(points: str) -> str:
    """Nearest station per point row: ``points`` must have columns rid, p_lat, p_lon."""
    d = haversine("p.p_lat", "p.p_lon", "s.s_lat", "s.s_lon")
    return (
        f"(SELECT rid, arg_min(division, struct_pack(d := dist, k := division)) AS division, min(dist) AS distance_km "
        f"FROM (SELECT p.rid, s.division, {d} AS dist FROM {points} p CROSS JOIN {STATIONS} s) GROUP BY rid)"
    )
