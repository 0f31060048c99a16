"""Hospital tables and ICU tables kept in two folders, catalog databases or database schemas."""

from __future__ import annotations

import tempfile
import uuid

import pytest

from cohortkit.operators.stays import icu_stay_details
from cohortkit.sources.schemas import HOSPITAL_TABLES
from cohortkit.sources.tables import ClinicalTables, two_places
from golden import golden_tables


def in_folders(spark, t):
    places = two_places(tempfile.mkdtemp(prefix="hospital-"), tempfile.mkdtemp(prefix="icu-"))
    for name in ClinicalTables.NAMES:
        t.table(name).write.parquet(f"{places[name]}/{name}.parquet")
    return ClinicalTables.from_files(spark, places)


def in_catalog(spark, t):
    run = uuid.uuid4().hex[:8]
    places = two_places(f"hospital_{run}", f"icu_{run}")
    for place in set(places.values()):
        spark.sql(f"CREATE DATABASE {place}")
    for name in ClinicalTables.NAMES:
        t.table(name).write.saveAsTable(f"{places[name]}.{name}")
    return ClinicalTables.from_catalog(spark, places)


def in_schemas(spark, t):
    url = f"jdbc:derby:memory:two_{uuid.uuid4().hex[:8]};create=true"
    places = two_places("hospital", "icu")
    for name in ClinicalTables.NAMES:
        t.table(name).write.format("jdbc").option("url", url).option("dbtable", f"{places[name]}.{name}").option(
            "driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver"
        ).save()
    return ClinicalTables.from_jdbc(spark, url, num_slices=3, schema=places)


@pytest.mark.parametrize("layout", [in_folders, in_catalog, in_schemas])
def test_tables_come_from_their_own_place(spark, layout):
    source = golden_tables(spark)
    t = layout(spark, source)
    for name in ClinicalTables.NAMES:
        assert sorted(map(str, t.table(name).collect())) == sorted(map(str, source.table(name).collect()))
    rows = {r.stay_id: r for r in icu_stay_details(t.icustays, t.admissions, t.patients).collect()}
    assert {s: (r.stay_number, r.age_admission, r.gender) for s, r in rows.items()} == {
        100: (1, 59, "F"), 101: (2, 59, "F"), 200: (1, 94, "M"), 300: (1, 45, "M"), 500: (1, 70, "F"),
        900: (1, None, None), 990: (1, None, "F"),
    }
    assert rows[990].admittime is None and rows[900].race == "OTHER"


def test_a_table_without_a_place_is_an_error(spark):
    t = ClinicalTables.from_files(spark, dict.fromkeys(HOSPITAL_TABLES, "/hospital"))
    with pytest.raises(KeyError, match="icustays"):
        t.icustays
