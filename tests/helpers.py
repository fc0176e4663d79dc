"""Test helpers: small hand-built tables with odd rows, DuckDB views and row normalisation.

Every incident, station, code, income and census row below is made up for the tests.
The rows are chosen to hit the parsing and grouping rules: padded and non-numeric ages,
bare and impossible dates, empty and lower-case statuses, repeated rows, report numbers
revised in the later file, unlocated and half-located positions, stations sharing a
position and one without a latitude, code lines without a description, money and
household sizes that do not parse, and ZIP codes repeated on either side.
"""

from __future__ import annotations

import csv
import io
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

INCIDENT_COLUMNS = [
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name", "rpt_dist_no", "crm_cd", "crm_cd_desc",
    "mocodes", "vict_age", "vict_sex", "vict_descent", "premis_desc", "weapon_used_cd", "weapon_desc", "status",
    "status_desc", "location", "cross_street", "lat", "lon",
]

AA = "AGGRAVATED ASSAULT - BLUNT OBJECT"
TS = "{} 12:00:00 AM"


def _incident(dr_no, rptd, occ, area, area_name, desc, mocodes, age, status, lat, lon, crm_cd="230", weapon=None):
    return {
        "dr_no": dr_no, "date_rptd": rptd, "date_occ": occ, "time_occ": "1930", "area": area,
        "area_name": area_name, "rpt_dist_no": "0101", "crm_cd": crm_cd, "crm_cd_desc": desc, "mocodes": mocodes,
        "vict_age": age, "vict_sex": "F", "vict_descent": "H", "premis_desc": "STREET",
        "weapon_used_cd": weapon, "weapon_desc": None if weapon is None else f"WEAPON {weapon}",
        "status": "AA", "status_desc": status, "location": "  100 MAIN ST  ", "cross_street": None,
        "lat": lat, "lon": lon,
    }


def early_incidents() -> list[dict]:
    d = TS.format
    rows = [
        _incident(1001, d("01/06/2015"), d("01/05/2015"), "01", "Central", AA, "0416 1822", "34", "Adult Arrest",
                  "34.05", "-118.25", weapon="200"),
        _incident(1002, d("02/06/2015"), d("02/05/2015"), "01", "Central", "aggravated assault – vehicle",
                  "0416  1822 ", "X", "UNK", "34.1", "0"),
        _incident(1003, d("03/06/2015"), d("03/05/2015"), "01", "Central", "AGGRAVATED  ASSAULT (DOUBLE)", None,
                  "70", "Adult Other", "0", "0"),
        _incident(1004, d("04/06/2015"), d("04/05/2015"), "01", "CENTRAL", AA, "2004", "24.5", " Invest Cont ",
                  " 34.0522 ", " -118.2437 "),
        _incident(1005, d("05/06/2015"), "03/04/2016", "02", "Harbor", AA, "2004 9999", " 07 ", "", "33.75",
                  "-118.29"),
        _incident(1006, d("06/06/2016"), d("02/30/2016"), "02", "Harbor", AA, "0416 0416", "-1", "invest cont",
                  None, "-118.29"),
        _incident(1007, d("07/06/2016"), "3/4/2016 garbage", "02", "Harbor ", "SIMPLE ASSAULT", "1822", "0",
                  None, "33.76", "-118.28"),
        _incident(1008, d("08/06/2016"), None, "03", None, AA, "3002", None, "Juv Arrest", "34.2", "-118.4"),
        _incident(1009, d("09/06/2016"), d("09/05/2016"), "03", "Hills", "Aggravated Assault on a guard",
                  "0400", "65", "Adult Arrest", "34.2", "-118.4"),
        _incident(1010, d("10/06/2016"), d("10/05/2016"), "03", "Hills", AA, "3002 0400", "18", "UNK",
                  "34.21", "-118.41"),
    ]
    rows.append(dict(rows[0]))  # an exact repeat of the first row
    rows.append(dict(rows[0]))  # and a third copy
    return rows


def late_incidents() -> list[dict]:
    d = TS.format
    rows = [
        _incident(2001, d("01/10/2021"), d("01/09/2021"), "01", "Central", AA, "0416", "25", "Adult Arrest",
                  "34.06", "-118.26"),
        _incident(2002, d("02/10/2021"), d("02/09/2021"), "01", "Central", AA, "2004 1822", "64", "UNK",
                  "34.06", "-118.26"),
        _incident(2003, d("03/10/2021"), d("03/09/2018"), "02", "Harbor", "robbery", "1822", "17", "Adult Arrest",
                  "33.74", "-118.3"),
        _incident(2004, d("04/10/2021"), "04/09/2019", "02", "Harbor", "ROBBERY", "9999 9998", "44", "UNK",
                  "33.74", "-118.3"),
        # Report 1002 revised: another status and another precinct spelling.
        _incident(1002, d("02/20/2015"), d("02/05/2015"), "01", "CENTRAL", "aggravated assault – vehicle",
                  "0416 1822", "X", "Adult Arrest", "34.1", "0"),
        # Report 1005 revised twice in the later file; the latest filing wins.
        _incident(1005, d("05/10/2016"), "03/04/2016", "02", "Harbor", AA, "2004", "7", "Adult Arrest",
                  "33.75", "-118.29"),
        _incident(1005, d("05/12/2016"), "03/04/2016", "02", "Harbor", AA, "2004", "7", "Juv Other",
                  "33.75", "-118.29"),
        _incident(2005, d("05/10/2022"), d("05/09/2022"), "03", "Hills", AA, "0400", "30", "Invest Cont",
                  "0", "0"),
    ]
    rows.append(dict(rows[1]))  # an exact repeat
    return rows


STATIONS = [
    # objectid, division, location, prec, x (longitude), y (latitude)
    (1, "Central", " 251 E 6TH ST ", "1", "-118.25", "34.05"),
    (2, "Harbor", "2175 JOHN S GIBSON BLVD", "5", "-118.29", "33.75"),
    (3, "Hills", "12760 OSBORNE ST", "19", "-118.41", "34.21"),
    (4, "Annex", "251 E 6TH ST", "1", "-118.25", "34.05"),  # same position as Central
    (5, "Ghost", "NOWHERE", "99", "-118.0", None),  # no latitude
]

CODE_LINES = [
    "MO_Code Description",
    "0416 Hit-Hit w/ weapon",
    "1822 Stranger",
    "0400 Force used",
    "2004 Suspect displayed a GUN",
    "3000 handgun found",
    "3001 weapons used",
    "3002 gun-like object",
    "3003 gunpoint robbery",
    " 5000 leading blank gun",
    "",
    "6000",
    "0416 Hit-Hit w/ weapon",
    "2004 another description",
    "7000   used weapon: knife",
]

INCOME = [
    # zip_code, community, median_income
    ("00501", "Holtsville, NY", "$52,312"),
    ("90001", "Florence", "---"),
    ("90002", "Watts", None),
    ("90003", "South, Central", "$0"),
    ("90004", "Hancock Park", "$40,000 "),
    ("90004", "Hancock Park", "$40,000 "),
    ("90005", "Koreatown", "$35,100"),
    ("90005", "Koreatown", "$36,000"),
    ("90099", "Nowhere", "$10,000"),
]

CENSUS = [
    # zip_code, total_population, median_age, total_males, total_females, total_households, average_household_size
    ("00501", "100", "40.1", "50", "50", "40", "2.50"),
    ("90001", "57110", "26.6", "28468", "28642", "12971", "4.4"),
    ("90002", "51223", "25.5", "24876", "26347", "11731", "n/a"),
    ("90003", "66266", "26.3", "32631", "33635", "15642", "0"),
    ("90004", "62180", "34.8", "31302", "30878", "22547", None),
    ("90005", "37681", "33.9", "19299", "18382", "15044", "2.5"),
    ("90005", "37681", "33.9", "19299", "18382", "15044", "2.5"),
    ("90006", "59185", "32.4", "30254", "28931", "18617", "3.13"),
]

STATUS_CHANGES = [
    # dr_no, changed_on, status_desc
    (1001, "02/20/2015 12:00:00 AM", "Adult Arrest"),
    (1001, "02/20/2015 12:00:00 AM", "Adult Arrest"),  # an exact repeat
    (1001, "03/01/2015 12:00:00 AM", "Invest Cont"),  # reopened
    (1001, "03/01/2015 09:00:00 AM", " UNK "),
    (1001, "05/10/2015", "Juv Other"),  # and closed again
    (1002, "01/01/2014 12:00:00 AM", "Adult Arrest"),  # before its first report
    (1002, "03/31/2015 12:00:00 AM", "Invest Cont"),
    (1002, "03/31/2015 12:00:00 AM", "Adult Other"),  # closed wins at the same time
    (1009, "soon", "Adult Arrest"),
    (1009, None, "Adult Arrest"),
    (1010, "10/30/2016 12:00:00 AM", None),
    (2005, "05/10/2022 12:00:00 AM", "Adult Arrest"),  # on the day of its report
    (9999, "05/10/2022 12:00:00 AM", "Adult Arrest"),  # no such report
]

INCOME_HEADER = ["Zip Code", "Community", "Estimated Median Income"]
CENSUS_HEADER = [
    "Zip Code", "Total Population", "Median Age", "Total Males", "Total Females", "Total Households",
    "Average Household Size",
]


def csv_line(values) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(["" if v is None else v for v in values])
    return buf.getvalue()


def csv_lines(header, rows, header_again_at: int | None = None) -> list[str]:
    lines = [csv_line(header)] + [csv_line(r) for r in rows]
    if header_again_at is not None:
        lines.insert(header_again_at, lines[0])
    return lines


def _write(path: str, columns: dict[str, pa.Array]) -> None:
    pq.write_table(pa.table(columns), path)


def _text_columns(rows, names, integer=()):
    cols = {}
    for n in names:
        values = [r[n] for r in rows]
        cols[n] = pa.array(values, type=pa.int64() if n in integer else pa.string())
    return cols


def write_tables(folder: str) -> str:
    """Write the hand-built tables as ``<folder>/<name>.parquet`` and return ``folder``."""
    os.makedirs(folder, exist_ok=True)
    _write(f"{folder}/incidents_2010s.parquet", _text_columns(early_incidents(), INCIDENT_COLUMNS, ["dr_no"]))
    # The later file lists the same columns in another order.
    late_order = list(reversed(INCIDENT_COLUMNS))
    _write(f"{folder}/incidents_2020s.parquet", _text_columns(late_incidents(), late_order, ["dr_no"]))
    names = ["objectid", "division", "location", "prec", "x", "y"]
    _write(
        f"{folder}/police_stations.parquet",
        {n: pa.array([s[i] for s in STATIONS], type=pa.int64() if i == 0 else pa.string()) for i, n in enumerate(names)},
    )
    names = ["dr_no", "changed_on", "status_desc"]
    _write(
        f"{folder}/case_status_changes.parquet",
        {n: pa.array([c[i] for c in STATUS_CHANGES], type=pa.int64() if i == 0 else pa.string()) for i, n in enumerate(names)},
    )
    _write(f"{folder}/mo_code_lines.parquet", {"value": pa.array(CODE_LINES, type=pa.string())})
    inc_names = ["zip_code", "community", "median_income"]
    _write(f"{folder}/income_by_zip.parquet", {n: pa.array([r[i] for r in INCOME]) for i, n in enumerate(inc_names)})
    cen_names = [
        "zip_code", "total_population", "median_age", "total_males", "total_females", "total_households",
        "average_household_size",
    ]
    _write(f"{folder}/census_by_zip.parquet", {n: pa.array([r[i] for r in CENSUS]) for i, n in enumerate(cen_names)})
    _write(
        f"{folder}/income_lines.parquet",
        {"value": pa.array(csv_lines(INCOME_HEADER, INCOME, header_again_at=4), type=pa.string())},
    )
    _write(
        f"{folder}/census_lines.parquet",
        {"value": pa.array(csv_lines(CENSUS_HEADER, CENSUS, header_again_at=3), type=pa.string())},
    )
    return folder


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``tables_dir`` as a view of the same name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def normalized(rows, digits: int = 6):
    """Rows as sorted tuples with floats rounded, for order-free comparison across engines."""

    def norm(v):
        if isinstance(v, float):
            return "nan" if v != v else round(v, digits)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        if isinstance(v, dict):
            return tuple(norm(x) for x in v.values())
        if hasattr(v, "isoformat"):
            return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
        return v

    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
