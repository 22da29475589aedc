import pytest

from beatline.plans import income
from sql_compare import assert_same_rows, table_dir

CASES = [
    (income.top_income_zips, income.TOP_INCOME_ZIPS_SQL),
    (income.bottom_income_zips, income.BOTTOM_INCOME_ZIPS_SQL),
    (income.descent_in_top_income_zips, income.DESCENT_IN_TOP_INCOME_ZIPS_SQL),
    (income.descent_in_bottom_income_zips, income.DESCENT_IN_BOTTOM_INCOME_ZIPS_SQL),
    (income.descent_by_zip_2015, income.DESCENT_BY_ZIP_2015_SQL),
    (income.incidents_per_zip_with_income, income.INCIDENTS_PER_ZIP_WITH_INCOME_SQL),
    (income.descent_by_income_quintile, income.DESCENT_BY_INCOME_QUINTILE_SQL),
    (income.geocode_incidents, income.GEOCODE_INCIDENTS_SQL),
    (income.decode_victim_descent, income.DECODE_VICTIM_DESCENT_SQL),
    (income.victim_descent_by_area, income.VICTIM_DESCENT_BY_AREA_SQL),
    (income.ungeocoded_coordinates, income.UNGEOCODED_COORDINATES_SQL),
    (income.geocode_conflicts, income.GEOCODE_CONFLICTS_SQL),
    (income.nearest_geocode_fill, income.NEAREST_GEOCODE_FILL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = table_dir(folder)
    assert_same_rows(job(spark, base), sql, base)


def test_nearest_fill_grid_equals_broadcast(spark):
    """The grid search returns what the broadcast search returns."""
    from beatline.plans import inputs

    base = table_dir("odd")
    inc, geo = inputs.incidents(spark, base), inputs.geocodes(spark, base)
    grid = income.fill_from_nearest_geocode(inc, geo, max_broadcast_sites=0, cell_deg=0.01)
    assert_same_rows(grid, income.NEAREST_GEOCODE_FILL_SQL, base)


def test_decode_descent_labels(spark):
    from beatline.functions import decode_descent

    codes = ["H", "X", "Z", "-", "", "h", None, "W"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r.d for r in df.select(decode_descent("c").alias("d")).collect()]
    assert got == ["Hispanic/Latin/Mexican", "Unknown", "Asian Indian", "-", "", "h", None, "White"]


def test_bottom_income_puts_unknown_first(spark):
    rows = [("90001", "Los Angeles (A)", "$50,000"), ("90002", "East Los Angeles", None),
            ("90003", "los angeles (b)", "$1"), ("90004", "Los Angeles", "n/a"), ("90005", None, "$2")]
    df = spark.createDataFrame(rows, "zip_code string, community string, median_income string")
    from beatline.sources.tables import clean_income

    got = income.rank_incomes(clean_income(df), 3, highest=False).collect()
    assert [(r.zip_code, r.median_income, r.income_rank) for r in got] == [
        ("90002", None, 1), ("90004", None, 2), ("90001", 50000, 3)]


def test_bottom_income_can_drop_unknown(spark):
    rows = [("90001", "Los Angeles (A)", "$50,000"), ("90002", "East Los Angeles", None), ("90004", "Los Angeles", "$7")]
    df = spark.createDataFrame(rows, "zip_code string, community string, median_income string")
    from beatline.sources.tables import clean_income

    got = income.rank_incomes(clean_income(df), 3, highest=False, drop_unknown=True).collect()
    assert [(r.zip_code, r.income_rank) for r in got] == [("90004", 1), ("90001", 2)]


def test_year_filter_uses_partition_column_when_present(spark, capsys):
    import os
    import tempfile

    from beatline.plans import curation, inputs

    base = table_dir("sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="byyear-"), "t")
    table = curation.write_partitioned(spark, inputs.incidents(spark, base), path)
    rows = income.incidents_of_year_with_descent(table, 2015)
    capsys.readouterr()
    rows.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    direct = income.incidents_of_year_with_descent(inputs.incidents(spark, base), 2015)
    assert rows.count() == direct.count()


def test_year_and_descent_filter_on_odd_rows(spark):
    # Made-up rows: blank, dash and lower-case codes stay; empty and NULL go; other years go.
    rows = [
        ("01/05/2015 12:00:00 AM", " "), ("02/05/2015 12:00:00 AM", "-"), ("03/05/2015 12:00:00 AM", ""),
        ("04/05/2015 12:00:00 AM", None), ("12/31/2015 12:00:00 AM", "h"), ("01/01/2016 12:00:00 AM", "H"),
        ("12/31/2014 12:00:00 AM", "W"), ("02/30/2015 12:00:00 AM", "B"),
    ]
    from beatline.sources.tables import clean_incidents
    from beatline.schemas import RAW_INCIDENT_SCHEMA

    full = [tuple([None, None, d] + [None] * 10 + [v] + [None] * 14) for d, v in rows]
    df = clean_incidents(spark.createDataFrame(full, RAW_INCIDENT_SCHEMA))
    kept = sorted(r.vict_descent for r in income.incidents_of_year_with_descent(df, 2015).collect())
    assert kept == [" ", "-", "h"]
