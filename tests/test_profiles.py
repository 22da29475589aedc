import math

import pytest

from beatline.plans import profiles
from sql_compare import assert_same_rows, duck_rows, table_dir

CASES = [
    (profiles.victim_age_bands_by_crime, profiles.VICTIM_AGE_BANDS_BY_CRIME_SQL),
    (profiles.victim_profile_by_crime, profiles.VICTIM_PROFILE_BY_CRIME_SQL),
    (profiles.top_crime_types_per_area, profiles.TOP_CRIME_TYPES_PER_AREA_SQL),
    (profiles.crime_code_cooccurrence, profiles.CRIME_CODE_COOCCURRENCE_SQL),
    (profiles.mocode_counts_by_crime, profiles.MOCODE_COUNTS_BY_CRIME_SQL),
    (profiles.area_name_consistency, profiles.AREA_NAME_CONSISTENCY_SQL),
    (profiles.hotspot_addresses, profiles.HOTSPOT_ADDRESSES_SQL),
    (profiles.approx_frequent_mocodes, profiles.FREQUENT_MOCODES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = table_dir(folder)
    assert_same_rows(job(spark, base), sql, base)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_places_within_five_percent(spark, folder):
    base = table_dir(folder)
    got = {(r.area, r.year): r.distinct_places for r in profiles.approx_distinct_places_by_area_year(spark, base).collect()}
    _, exact = duck_rows(profiles.EXACT_DISTINCT_PLACES_BY_AREA_YEAR_SQL, base)
    exact = {(a, y): v for a, y, v in exact}
    assert set(got) == set(exact)
    for key, v in exact.items():
        assert abs(got[key] - v) <= 0.05 * v, key


def test_median_age_rank_error(spark):
    base = table_dir("sf0.01")
    got = {r.crm_cd: r for r in profiles.approx_median_victim_age_by_crime(spark, base).collect()}
    from beatline.plans.sql_parts import INCIDENTS_ALL

    _, ages = duck_rows(f"SELECT crm_cd, vict_age FROM {INCIDENTS_ALL} WHERE vict_age > 0", base)
    by_code = {}
    for code, age in ages:
        by_code.setdefault(code, []).append(age)
    assert set(got) == set(by_code)
    for code, xs in by_code.items():
        xs.sort()
        n = len(xs)
        assert got[code].n_victims == n
        exact_rank = math.ceil(0.5 * n)
        ranks = [i + 1 for i, a in enumerate(xs) if a == got[code].median_age]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_code_pairs_on_odd_rows(spark):
    rows = [(1, 2, 2, None), (3, 1, None, 2), (None, None, None, None), (5, 5, 5, 5), (1, 2, 3, 4)]
    df = spark.createDataFrame(rows, "crm_cd_1 int, crm_cd_2 int, crm_cd_3 int, crm_cd_4 int")
    got = sorted(map(tuple, profiles.code_pairs(df).collect()))
    assert got == [(1, 2, 3), (1, 3, 2), (1, 4, 1), (2, 3, 2), (2, 4, 1), (3, 4, 1)]
