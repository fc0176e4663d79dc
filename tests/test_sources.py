"""Readers and writers: CSV files and lines, name cleaning, trimming and Parquet round trips."""

from __future__ import annotations

import pytest
from helpers import csv_lines, normalized
from pyspark.sql.types import LongType, StringType, StructField, StructType

from caseload.plans import ingest
from caseload.sources import (
    clean_names,
    drop_header_lines,
    find_header,
    pick_fields,
    read_csv,
    read_table,
    select_or_null,
    table_from_csv_lines,
    trim_values,
    write_table,
)


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "value string")


def test_quoted_fields_keep_commas_and_quotes(spark):
    lines = csv_lines(["Zip Code", "Community", "Income"], [("00501", 'Say "hi", Town', "$1,200"), ("90001", None, "")])
    got = table_from_csv_lines(lines_df(spark, lines), {"Zip Code": "zip", "Community": "c", "Income": "i"}).collect()
    assert [tuple(r) for r in got] == [("00501", 'Say "hi", Town', "$1,200"), ("90001", None, None)]


def test_every_header_copy_is_dropped(spark):
    lines = csv_lines(["a", "b"], [("1", "2"), ("3", "4")], header_again_at=2)
    got = drop_header_lines(lines_df(spark, lines)).collect()
    assert [r[0] for r in got] == ["1,2", "3,4"]


def test_header_found_by_name_when_it_is_not_first(spark):
    lines = ["1,x,2", "Zip Code,Name,Size", "3,y,4", "Zip Code,Name,Size"]
    df = lines_df(spark, lines)
    assert find_header(df, ["Zip Code", "Size"]) == "Zip Code,Name,Size"
    got = table_from_csv_lines(df, {"Zip Code": "zip", "Size": "size"}).collect()
    assert sorted(tuple(r) for r in got) == [("1", "2"), ("3", "4")]


def test_quoted_header_names_are_found(spark):
    lines = ['1,"a,b",2', '"Zip Code","Name, full",Size']
    assert find_header(lines_df(spark, lines), ["Zip Code", "Name, full"]) == lines[1]


def test_two_different_header_lines_are_an_error(spark):
    lines = ["1,2", "Zip Code,Size", "Size,Zip Code"]
    with pytest.raises(ValueError):
        find_header(lines_df(spark, lines), ["Zip Code", "Size"])


def test_missing_header_column_is_an_error(spark):
    with pytest.raises(ValueError):
        table_from_csv_lines(lines_df(spark, ["a,b", "1,2"]), {"c": "c"})


def test_pick_fields_by_position_with_short_lines(spark):
    got = pick_fields(lines_df(spark, ['1,"a,b",3', "4"]), [0, 2], ["x", "z"]).collect()
    assert [tuple(r) for r in got] == [("1", "3"), ("4", None)]


def test_clean_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "` a ` int, `b ` int")
    assert clean_names(df).columns == ["a", "b"]
    with pytest.raises(ValueError):
        clean_names(spark.createDataFrame([(1, 2)], "` a` int, `a ` int"))


def test_trim_values_keeps_tabs_zeros_and_nulls(spark):
    df = spark.createDataFrame([(" 01 ", "\tx\t", None, 7)], "a string, b string, c string, d long")
    assert tuple(trim_values(df).first()) == ("01", "\tx\t", None, 7)
    twice = trim_values(trim_values(df))
    assert tuple(twice.first()) == tuple(trim_values(df).first())


def test_select_or_null_reads_a_missing_column_as_null(spark):
    schema = StructType([StructField("a", LongType()), StructField("z", StringType())])
    got = select_or_null(spark.createDataFrame([(1,)], "a long"), schema)
    assert got.dtypes == [("a", "bigint"), ("z", "string")] and tuple(got.first()) == (1, None)


def test_csv_file_ingest_round_trip(spark, tmp_path):
    path = tmp_path / "stations.csv"
    path.write_text(" OBJECTID ,DIVISION,X,Y\n1, Central ,-118.25,34.050\n2,Harbor ,-118.29,0033.75\n")
    raw = read_csv(spark, str(path))
    assert raw.columns == [" OBJECTID ", "DIVISION", "X", "Y"]
    out = ingest.ingest_csv(spark, {"stations": str(path)}, str(tmp_path / "out"))
    got = spark.read.parquet(out["stations"])
    assert got.columns == ["OBJECTID", "DIVISION", "X", "Y"]
    assert [tuple(r) for r in got.orderBy("OBJECTID").collect()] == [
        ("1", "Central", "-118.25", "34.050"),
        ("2", "Harbor", "-118.29", "0033.75"),
    ]


def test_code_file_ingest(spark, tmp_path):
    path = tmp_path / "codes.txt"
    path.write_text("MO_Code Description\n0416 Hit w/ weapon\n6000\n\n 5000 x\n")
    out = ingest.ingest_code_file(spark, str(path), str(tmp_path / "out"))
    got = normalized(spark.read.parquet(out).collect())
    assert got == normalized([("MO_Code", "Description"), ("0416", "Hit w/ weapon"), ("6000", None), ("", None), ("", "5000 x")])


def test_write_table_replaces_earlier_output(spark, tmp_path):
    base = str(tmp_path)
    write_table(spark.createDataFrame([(1,), (2,)], "a long"), base, "t")
    write_table(spark.createDataFrame([(3,)], "a long"), base, "t")
    assert [r[0] for r in read_table(spark, base, "t").collect()] == [3]


def _brute_income_per_person(spark, tables_dir):
    """income per person from the raw lines with Python's csv module, header found by name."""
    import csv as pycsv

    def table(name, wanted):
        lines = [r[0] for r in read_table(spark, tables_dir, name).collect()]
        header = next(line for line in lines if set(wanted) <= set(next(pycsv.reader([line]))))
        names = next(pycsv.reader([header]))
        rows = [next(pycsv.reader([line])) for line in lines if line != header]
        idx = [names.index(w) for w in wanted]
        return [tuple((r[i] if i < len(r) and r[i] != "" else None) for i in idx) for r in rows]

    def num(text, money=False):
        if text is None:
            return None
        t = text.replace("$", "").replace(",", "") if money else text
        try:
            return float(t.strip(" "))
        except ValueError:
            return None

    census = table("census_lines", ["Zip Code", "Average Household Size"])
    income = table("income_lines", ["Zip Code", "Estimated Median Income"])
    out = []
    for zc, size in census:
        for zi, money in income:
            if zc is not None and zc == zi:
                s, m = num(size), num(money, money=True)
                out.append((zc, None if s is None or m is None or s == 0 else m / s))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_income_from_csv_lines_equals_a_plain_parse(spark, small_dir, odd_dir, which):
    from caseload.plans import income

    tables_dir = {"small": small_dir, "odd": odd_dir}[which]
    got = income.income_per_person_csv(spark, tables_dir).collect()
    assert normalized(got) == normalized(_brute_income_per_person(spark, tables_dir))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_census_fields_by_position_equal_a_plain_parse(spark, small_dir, odd_dir, which):
    import csv as pycsv

    import pyarrow.parquet as pq

    from caseload.plans import income

    tables_dir = {"small": small_dir, "odd": odd_dir}[which]
    lines = pq.read_table(f"{tables_dir}/census_lines.parquet").column("value").to_pylist()
    want = []
    for line in lines:
        if line == income.CENSUS_HEADER:
            continue
        fields = next(pycsv.reader([line]))
        pick = [fields[i] if i < len(fields) and fields[i] != "" else None for i in (0, 6)]
        want.append(tuple(pick))
    got = income.census_fields_by_position(spark, tables_dir).collect()
    assert normalized(got) == normalized(want)


def test_csv_file_ingest_keeps_quoted_commas_and_quotes(spark, tmp_path):
    path = tmp_path / "income.csv"
    # Made-up income rows with quoted money and community names.
    path.write_text('Zip Code,Community,Estimated Median Income\n00501,"Holtsville, NY","$52,312"\n'
                    '90001,"Say ""hi"" town",---\n')
    out = ingest.ingest_csv(spark, {"income": str(path)}, str(tmp_path / "out"))
    got = sorted(tuple(r) for r in spark.read.parquet(out["income"]).collect())
    assert got == [("00501", "Holtsville, NY", "$52,312"), ("90001", 'Say "hi" town', "---")]
